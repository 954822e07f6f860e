"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.queries.common import create_report_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "en": "the and ing er th on wh ed ly sh".split(),
    "de": "sch ein ung ber keit ü zu ch ge pf".split(),
    "fr": "eau que ment é ou le aux oi ç elle".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """id digest hash size count chunk bucket key node row label score predicted lang_pred features host path
    vector rank token_ids decoded n_tokens licence lines segment word start hit probability _piece""".split()


def generate_prose(seed: int, num_words: int = 120, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_spam(seed: int, num_words: int = 120) -> str:
    return generate_prose(seed, num_words).upper().replace(" ", "!!! $$$ ")


def table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that could collide with operators' internal ones."""
    df = create_report_df(spark, rows, schema)
    extra_columns = {
        name: F.lit("extra")
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)
