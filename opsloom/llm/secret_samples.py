"""Generate synthetic labeled tokens for the secret scanner, for teams without their own training data.

Real credentials should not be collected into a training set, and are not needed: key generators sample
uniformly from a few alphabets. Ordinary identifiers are built from words in the corpus itself.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    explode,
    format_string,
    initcap,
    left,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from opsloom.llm.arrays import let
from opsloom.llm.corpus import text_or_empty, deterministic_uniform

# Alphabets for hexadecimal, base32, base36, base62 and base64 keys.
KEY_ALPHABETS = [
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
]

# Words common in source code identifiers and config keys, which a prose corpus may lack.
CODE_WORDS = """
    abstract access account adapter address amount application array async attribute authentication backup balance
    batch buffer builder button cache calculate callback change channel check class click client collection column
    command component configuration connection container content context controller convert count create current
    customer database default delete deployment description directory display document download element employee
    enable environment error event exception execute extension factory field file filter find first format from
    function generate get group handler header helper history http image implementation index information
    initialize input instance interface internal item json key language last length library limit list listener
    load location logger manager maximum memory message method minimum model module name network notification
    null number object option order output package parameter parse path payment permission pointer policy process
    production profile project property provider query queue read record repository request resource response
    result retry schedule search service session setting size source start status storage stream string system
    table template test thread timeout total transaction type update user validate value version view window write
""".split()

_KEY_LENGTH = 32
_NAMES_PER_TEXT = 25


def generate_labeled_tokens(docs: DataFrame, *, sample_size: int = 2000) -> DataFrame:
    """Return `token` and `is_secret` rows: random keys, and identifiers built from at most `sample_size` documents."""
    spark = docs.sparkSession
    num_keys = sample_size * _NAMES_PER_TEXT
    seed = col("id")

    def generate_key(alphabet: Column) -> Column:
        positions = sequence(lit(1), lit(_KEY_LENGTH))
        return array_join(
            transform(
                positions, lambda position: _pick_by_hash(alphabet, seed, position)
            ),
            "",
        )

    keys_df = spark.range(num_keys).select(
        let(split(_pick_by_hash(lit(KEY_ALPHABETS), seed), ""), generate_key).alias(
            "token"
        )
    )

    randomized_df = docs.select(
        deterministic_uniform("doc_id", "text").alias("draw"),
        text_or_empty().alias("text"),
    )
    sample_df = (
        randomized_df.where(col("draw") * docs.count() < 2 * sample_size)
        .orderBy("draw")
        .limit(sample_size)
    )
    code_words_df = spark.range(sample_size // 4 + 1).select(
        deterministic_uniform("id").alias("draw"), lit(" ".join(CODE_WORDS))
    )
    words = regexp_extract_all(
        "text", lit("(?<![A-Za-z0-9])[A-Za-z]{2,40}+(?![A-Za-z0-9])"), 0
    )
    identifiers_df = sample_df.union(code_words_df).select(
        explode(let(array_distinct(words), _generate_identifiers)).alias("token")
    )
    return keys_df.withColumn("is_secret", lit(True)).union(
        identifiers_df.withColumn("is_secret", lit(False))
    )


def _generate_identifiers(words: Column) -> Column:
    def build_identifier(index: Column) -> Column:
        seed = xxhash64("draw", index)
        return let(
            lower(
                concat_ws(" ", *(_pick_by_hash(words, seed, lit(n)) for n in range(3)))
            ),
            _format_identifier,
        )

    return when(
        size(words) > 0,
        transform(sequence(lit(1), lit(_NAMES_PER_TEXT)), build_identifier),
    )


def _format_identifier(phrase: Column) -> Column:
    """Format a phrase as an identifier in a common naming style, sometimes with a version, number or date suffix."""
    pascal_case = translate(initcap(phrase), " ", "")
    styles = [
        pascal_case,
        overlay(pascal_case, left(phrase, lit(1)), 1),
        *(translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
        *(translate(upper(phrase), " ", separator) for separator in ("", "_")),
    ]
    number = pmod(F.hash(phrase), lit(20_000))
    date = date_from_unix_date(number + 5_000)
    suffixes = [
        number.cast("string"),
        format_string("_v%d", number % 10),
        date_format(date, "'_'yyyyMMdd"),
        date_format(date, "'-'yyyy-MM-dd"),
        *[lit("")] * 16,
    ]
    return concat(
        _pick_by_hash(array(styles), phrase),
        _pick_by_hash(array(suffixes), phrase, lit(1)),
    )


def _pick_by_hash(choices: Column, *seed: Column) -> Column:
    return choices[pmod(xxhash64(*seed), size(choices)).cast("int")]
