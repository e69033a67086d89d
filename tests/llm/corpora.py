"""Small test corpora and related helpers. All texts, insults and addresses are synthetic."""

import io
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_multiset

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
_SYLLABLES = "ba ke li mo nu ra se ti vo zu plen strak worm gült".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row text_hash size words lines kept count score shard first node flips split key rank length ids".split(),
    *"position start epoch target label host path rule verdict tokens vector n_words _key0 a.b".split(),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    """Generate text that mixes pseudo-words with common words of `lang`, with three sentences per line."""
    common_words, tokens = COMMON_WORDS[lang], []
    for position in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))
        if rng.random() < 0.35:
            [word] = rng.choices(
                common_words, [1 / rank for rank in range(2, len(common_words) + 2)]
            )
        separator = (
            ".\n" if position % 36 == 35 else ". " if position % 12 == 11 else " "
        )
        tokens.append((word.capitalize() if position % 12 == 0 else word) + separator)
    return "".join(tokens).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate IDs and rows."""
    rng = Random(7)
    duplicate_text = generate_text(rng, 80)
    long_text = generate_text(rng, 60_000)
    return [
        (9001, None, "en", "a"),
        (9002, "", None, None),
        (9003, " \t\n\v\f\r ", "en", "a"),
        (9004, "one", "en", "b"),
        (9005, "É\u00a0İ \u2028 𝔘𝔫𝔦 \x00 漢字", "xx", "é"),
        (9006, long_text, "en", "b"),
        (9007, "x" * 100_000, "en", "b"),
        (9008, duplicate_text, "en", "a"),
        (9008, duplicate_text, "en", "a"),
        (9008, generate_text(rng, 70), "en", "a"),
        (None, generate_text(rng, 90), None, None),
        (None, None, None, None),
        (-(2**63), generate_text(rng, 60), "en", ""),
        (2**63 - 1, generate_text(rng, 60), "en", ""),
    ]


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build a documents table from (doc_id, text) tuples, optionally followed by lang and source."""
    filled_rows = [
        (
            *row,
            *("en", "web")[len(row) - 2 :],
            len(row[1]) if row[1] is not None else None,
        )
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in filled_rows],
        DOCUMENT_SCHEMA,
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def write_tables(data_dir, **tables: pa.Table) -> str:
    """Write each table to `data_dir` as Parquet, with the conflicting columns appended."""
    for name, table in tables.items():
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array([column_name] * len(table), pa.string())
            )
        pq.write_table(table, f"{data_dir}/{name}.parquet", row_group_size=50)
    return str(data_dir)


def make_label_table(rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def read_stored_rows(data_dir: str, table: str, *column_names: str) -> list[tuple]:
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(column_names)
    ).to_pydict()
    return list(zip(*columns.values(), strict=True))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows(to_multiset(df.toArrow()), Counter(expected))


def assert_matches_reference_sql(
    df: DataFrame, reference_sql: str, data_dir: str, table: str
) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(reference_sql).to_arrow_table()
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_multiset(actual), to_multiset(expected))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
