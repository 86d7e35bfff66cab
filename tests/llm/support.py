"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketworks.llm.tokenizing import resolve_tokenizer_path
from tests.support import assert_same_rows, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "WORD",
    "Émile  É é\u00a0x\u2003y\x1cz",
    "It's 12,345.6... <|endoftext|> 😀\x00 七転び八起き\n\nΟΔΟΣ. e\u0301",
    "long text " * 6000,
    "x" * 5000,
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "word"),
    (-(2**63), "lowest id"),
    (2**63 - 1, "highest id"),
    (None, "no id"),
]

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "key content serial node score kept n_tokens held_out digest length offset row draw block epoch count _place"
).split()


def documents(
    spark: SparkSession, records: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Build a (doc_id, text, ...) DataFrame with extra columns chosen to expose name collisions."""
    docs = make_df(spark, f"doc_id bigint, text string{extra_columns_ddl}", records)
    return docs.withColumns(
        {name: F.create_map(F.lit("made"), F.lit("up")) for name in _CLASHING_COLUMNS}
    ).coalesce(2)


def generate_words(
    seed: int, num_words: int, syllables: str = "ka ri to mu ne sa lo pi"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs that the ``tokenizers`` library produces for the whole text."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of this task")

    return df.mapInArrow(fail_once, df.schema)


def assert_matches_sql(result_df: DataFrame, data_dir: str, reference_sql: str) -> None:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(reference_sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
