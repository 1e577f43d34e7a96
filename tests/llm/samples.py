"""Test corpus generators. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """key document size digest score spans rest group copy copies draw label rank host shard
    weight unit lines edits overlaps n_tokens a.b""".split()


def words(
    seed: object, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(seed: object, count: int, **options) -> str:
    return " ".join(words(seed, count, **options))


def mutate_text(text: str, rng: random.Random, num_edits: int) -> str:
    """Replace randomly chosen words with the text's first word or a newly generated one."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(
            [tokens[0], generate_text(rng.random(), 1)]
        )
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame with conflicting columns. Rows may omit trailing fields."""
    return with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
