"""Normalize text to a template: lowercase tokens with typed placeholders for numbers, names and units.

"Tom runs 5 km a day." and "Mary Ann runs twelve miles a day!" have the same template. The word lists are
English; in other languages, digits, capitalised words and the unit symbols are still recognised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency and proportion.
_UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ ₹ cent cents dollar dollars euro euros rupee rupees yen
    % ° percent degree degrees
""".split()
# Words that often start a sentence, and so are capitalised without being names.
_SENTENCE_STARTERS = """
    a an the this that these those there each every all some both no he she it we you they his her its their my our
    if in on at by for from of to with after before during as and but or so then now
    how what which who whose when where why is are was were do does did has have can will would
    find compute calculate solve suppose given let
""".split()

_NAME_WORD_PATTERN = rf"(?=\p{{Lu}})(?!(?:{'|'.join(map(str.title, _SENTENCE_STARTERS))})\b)\p{{Lu}}\p{{Ll}}++(?![\p{{L}}\p{{M}}])"
_TOKEN_PATTERN = rf"{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{1,3}}|[\p{{L}}\p{{M}}]+|[0-9]+(?:[.,][0-9]+)*+|[\p{{Sc}}%°]"


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: ``values`` (the lowercase tokens) and ``template``.

    A token is a word, a name of up to four words, a number or a unit symbol. Punctuation and whitespace are dropped.
    """
    tokenized = df.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    )
    lowercased = tokenized.withColumn(
        "values", F.transform("tokens", lambda token: F.lower(token))
    )
    return lowercased.withColumn(
        "template", F.zip_with("tokens", "values", _canonicalize_token)
    ).drop("text", "tokens")


def is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _canonicalize_token(token: Column, value: Column) -> Column:
    is_number = F.ascii(token).between(ord("0"), ord("9")) | value.isin(_NUMBER_WORDS)
    is_name = (
        (token != value) & (token != F.upper(token)) & ~value.isin(_SENTENCE_STARTERS)
    )
    return (
        F.when(is_number, NUMBER)
        .when(value.isin(_UNITS), UNIT)
        .when(is_name, NAME)
        .otherwise(value)
    )
