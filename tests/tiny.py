"""Minimal warehouse test data, small enough to calculate the expected data marts by hand."""

from datetime import date

from ridelake.schemas import (
    BUCKETS,
    CALENDAR,
    CITIES,
    PASSENGER_TARGETS,
    RATING_TARGETS,
    SUMMARY,
    TRIP_TARGETS,
    TRIPS,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

TINY_TABLES = {
    TRIPS: [
        ("t1", JANUARY, "A", "new", 10, 100, 8, 9),
        ("t2", date(2024, 1, 2), "A", "Repeated", 20, 150, 6, 7),
        ("t3", date(2024, 1, 6), "A", "NEW", 0, 50, 9, None),
        ("t4", date(2024, 1, 2), "A", None, 5, 40, None, 5),
        ("t5", date(2024, 2, 2), "B", "repeat", 3, 10, 7, 7),
        ("t6", JANUARY, "Z", "new", 1, 1, 1, 1),
        ("t7", date(2024, 3, 1), "A", "new", 1, 1, 1, 1),
    ],
    CITIES: [("A", "Alpha"), ("B", "Beta")],
    CALENDAR: [
        (JANUARY, JANUARY, "January", "Weekday"),
        (date(2024, 1, 2), JANUARY, "January", "Weekday"),
        (date(2024, 1, 6), JANUARY, "January", "Weekend"),
        (date(2024, 2, 2), FEBRUARY, "February", "Weekday"),
    ],
    SUMMARY: [("2024-01-01", "A", "2", "1", "3"), ("2024-02-01", "B", "0", "0", "0")],
    TRIP_TARGETS: [(JANUARY, "A", 5), (FEBRUARY, "B", 2)],
    PASSENGER_TARGETS: [("2024-01-01", "A", "4"), ("2024-02-01", "A", "9")],
    RATING_TARGETS: [("A", "8.5")],
    BUCKETS: [("2024-01-01", "A", "2-Trips", "3"), ("2024-01-01", "A", "3-Trips", "1")],
}
