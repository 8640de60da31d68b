"""Corpus test data and helpers. All text is synthetic, including noise and special characters."""

from __future__ import annotations

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from recordflow.llm import queries
from recordflow.queries.equivalent_sql import load_named_sql
from tests.support import create_df

# Maps each language to its stop words and the syllables used to generate all other words.
LANGUAGES = {
    "north": ("ok av til som er ikke", "skj orn vik dal fjo rud berg stad hav tor"),
    "south": ("la di che per una con", "ri zio ne to ma glia ccio ve lu pa"),
    "east": ("и не на что по это", "ско вра ние про ст ли до ра ми ку"),
}

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "version",
    "row",
    "words",
    "kept",
    "line",
    "lines",
    "removed",
    "rest",
    "score",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f\n",
    "one",
    "One",
    "two words",
    "12345 !!! ???",
    "ÉCOLE école İ \N{KELVIN SIGN} a\N{NO-BREAK SPACE}b c\x85d e\x1cf \0 𠁂 \N{LINE SEPARATOR} end",
    "x" * 3000,
]


def generate_text(
    seed: object, num_words: int, lang: str = "north", line_words: int | None = None
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    stop_words, syllables = (entry.split() for entry in LANGUAGES[lang])
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(num_words)
    ]
    step = line_words or num_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{tag}"
    return " ".join(words)


def split_lowercase_words(text: str | None) -> list[bytes]:
    """Split text into byte tokens on ASCII whitespace, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()


def split_plain_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang), plus ``CLASHING_COLUMNS``."""
    rows_with_lang = [(*row, "north")[:3] for row in rows]
    docs = create_df(
        spark, "doc_id bigint, text string, lang string", rows_with_lang
    ).coalesce(num_partitions)
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def assert_columns_preserved(result, docs) -> None:
    """Assert that a filtering operator preserved the columns from :func:`make_documents_df`."""
    assert result.dtypes == docs.dtypes
    assert {row[3:] for row in result.collect()} <= {CLASHING_COLUMNS}


def write_corpus(output_dir: Path, docs=(), benchmark_items=(), pages=()) -> str:
    """Write the three source tables from (text, lang) rows, benchmark texts and (url, html) rows."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (n, text, lang, None, len(text or ""))
                for n, (text, lang) in enumerate(docs)
            ],
        ),
        "benchmark": (
            {"item_id": long_type, "text": string_type},
            list(enumerate(benchmark_items)),
        ),
        "pages": (
            {"page_id": long_type, "url": string_type, "html": string_type},
            [(n, *page) for n, page in enumerate(pages)],
        ),
    }
    for name, (fields, rows) in tables.items():
        records = [dict(zip(fields, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the package's SQL statements in DuckDB."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        sql = load_named_sql(query_name, Path(queries.__file__).with_name("sql"))
        return connection.sql(sql).to_arrow_table()
