"""Streaming ingestion of staged files, with one stream per feed."""

import hashlib
from collections.abc import Collection

from ridelake.concurrency import map_concurrently
from ridelake.ingest.feeds import Feed
from ridelake.ingest.loader import FileLoader
from ridelake.schemas import FILE_FED_TABLES
from ridelake.streaming.incremental import for_each_delivery


def ingest_new_files(
    loader: FileLoader, tables: Collection[str] = FILE_FED_TABLES
) -> None:
    """Ingest each new file for the tables' feeds exactly once, then archive it.

    A failing feed does not block the others; its error is raised at the end.
    """
    feeds, stalled_feeds = loader.prepare(tables), []

    def ingest_feed(feed: Feed) -> None:
        if not (loader.stage.root / feed.folder).exists():
            return
        # Which files belong to a feed also depends on the other feeds in the same folder.
        feed_definitions = repr(
            [other for other in loader.feeds if other.folder == feed.folder]
        )
        state_dir = (
            loader.log.location
            / f"_feed{feed.id}-{hashlib.sha256(feed_definitions.encode()).hexdigest()[:16]}"
        )
        lines = loader.stage.arriving_lines(feed.folder, feed.name_glob)
        try:
            for_each_delivery(
                lines, state_dir, lambda batch_df, _: loader.load_lines(feed, batch_df)
            )
        except Exception as error:
            if "FAILED_READ_FILE" in str(error):
                stalled_feeds.append(feed)
            raise

    try:
        with loader.few_listing_tasks():
            map_concurrently(loader.spark, ingest_feed, feeds)
    finally:
        # Archive the files and batch-load any that the streams cannot, such as those blocked by an unreadable file.
        loader.load_feeds(
            feeds, streamed=[feed for feed in feeds if feed not in stalled_feeds]
        )
