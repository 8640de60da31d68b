"""Small source tables for tests. All data is synthetic, including the deliberately corrupt text."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from recordflow.sources.schemas import CATALOG_COLUMNS, TABLE_SCHEMAS

RATINGS_HEADER = "userId,movieId,rating,timestamp"
CATALOG_HEADER = ",".join(CATALOG_COLUMNS)
ERROR_PAGE = "<html>Export failed</html>"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_imdb_id(film: int) -> str:
    return f"tt{film:07d}"


def make_film_page(film: int, overrides: dict | None = None) -> dict:
    """Build a page record that is classified as a film."""
    return {
        "url": f"https://pages.example/{film}",
        "title": f"Film {film}",
        "Director": "Ann Ito",
        "imdb_link": f"https://films.example/title/{make_imdb_id(film)}/",
    } | (overrides or {})


def make_catalog_row(film: int, **overrides) -> dict:
    """Build a catalog row that passes the cleaning rules."""
    return (
        dict.fromkeys(CATALOG_COLUMNS)
        | {
            "adult": "False",
            "budget": "100",
            "genres": "[{'id': 1, 'name': 'Drama'}]",
            "id": film,
            "imdb_id": make_imdb_id(film),
            "release_date": "2000-05-05",
            "revenue": "200",
            "runtime": "90",
            "title": f"Film {film}",
            "video": "False",
        }
        | overrides
    )


def make_catalog_csv(rows: list[dict], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, CATALOG_COLUMNS, lineterminator=line_terminator)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_delivery_rows(texts: list[str | None], first_id: int = 1) -> list[tuple]:
    """Build delivery rows with ascending IDs and descending arrival times around a DST start."""
    latest_arrival = datetime(2024, 3, 10, 2, 59, 59, 999_999)
    return [
        (
            file_id,
            "export",
            latest_arrival - timedelta(minutes=10 * (file_id // 2)),
            text,
        )
        for file_id, text in enumerate(texts, first_id)
    ]


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    fields = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table in TABLE_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build source tables covering every edge case that the jobs handle."""
    records = [
        (7 * index - 20, text) for index, text in enumerate(_make_record_texts())
    ]
    random.Random(1).shuffle(records)
    return {
        "film_records": records,
        "film_catalog": [
            (3 * n - 5, *row.values()) for n, row in enumerate(_make_catalog_rows())
        ],
        "film_ratings": _make_rating_rows(),
        "record_files": make_delivery_rows(_make_record_files(), first_id=-2),
        "catalog_files": make_delivery_rows(_make_catalog_files()),
        "rating_files": make_delivery_rows(_make_rating_files()),
    }


_MONEY_SAMPLES = [
    "$2.5 million",
    "$1.5 Billion",
    "$3 millon",
    "$12,345,678",
    ["US$", "30 million"],
    "$10–12 million",
    "$10-$12 million",
    "$5 million (1990–91)",
    "$5 million (re-release)",
    "$4[2] million",
    "£3 million",
    "$500",
    "$1,234 million",
    "$1,234,567 million",
    "$1.234",
    "$1.234.567",
    "$ 7. MILLION",
    "$1—\n$2,000-",
    "$0 million",
    "",
    [],
    None,
    5_000_000,
    True,
    {"usd": 5},
    '["$1 million"]',
]
_FREE_TEXT_DATE_SAMPLES = [
    "July 14, 1996",
    "July 14, 1997",
    "1998/07/14",
    "14 July 1996",
    "July 4, 1996",
    "TBA",
    "july 14, 1996",
    "February 30, 1996",
    "1996-13-14",
    "1996-00-14",
    "0000",
    "May 0000",
    "0001",
    2001,
    ["14 July 1999", "(", "1999-07-14", ")"],
    "1996\n07\n14",
    "1996\r07\r14",
    "1996107114",
    "May\n2003",
    "October 10, 1582",
    "1996𠁂07𠁂14",
    "٢٠٠١",
    "9999-12-31",
    "February 29, 1900",
    None,
    "",
]
_DURATION_SAMPLES = [
    "102 minutes",
    ["102 min", "110 min"],
    "1 hour 30 minutes",
    "1h30",
    "2 hrs",
    "1 hr, 30 min",
    "90–100 minutes",
    "1.5 hours",
    "unknown",
    "95 Minutes",
    "95\u00a0min",
    "\nm",
    95,
    "",
    [],
    None,
    "0 min",
    "99999999999999999999 m",
]
_NUMBER_SAMPLES = [
    "0",
    " 7 ",
    "+5",
    "-5.",
    ".5",
    "4e-06",
    "1e999",
    "NaN",
    "inf",
    "5d",
    "1,200",
    "\t5",
    "5\n",
    "",
    " ",
    None,
    "9223372036854775807",
    "9223372036854775808",
    "-0",
    "0x10",
    "١٢",
]
_ISO_DATE_SAMPLES = [
    "1960-06-15",
    " 2014-01-01 ",
    "1996",
    "1996-7-4",
    "1996-02-30",
    "0000-01-01",
    "0001-01-01",
    "",
]
_TEXT_SAMPLES = [
    ' "Quoted", she said,\nand left ',
    "a\r\nb",
    "a\rb",
    'back\\slash \\"',
    "#1",
    "NA",
    " ",
    '"',
    '""',
    "𠁂 Ünï ",
    "x" * 40_000,
    "\n",
    "tab\t",
    "ends with \\",
]


def _make_record_texts() -> list[str]:
    pages = [
        make_film_page(
            film,
            {
                "Budget": budget,
                "Box office": _MONEY_SAMPLES[(film + 1) % len(_MONEY_SAMPLES)],
                "Release date": _FREE_TEXT_DATE_SAMPLES[
                    film % len(_FREE_TEXT_DATE_SAMPLES)
                ],
                "Running time": _DURATION_SAMPLES[film % len(_DURATION_SAMPLES)],
                "Language": [["A", "B"], ["B", "A"], "A", ["A"], [], None][film % 6],
                "Starring": ["Bo", " Bo ", "", f"Star {film % 3}"],
                "Productioncompany ": [" Reel ", "Reel", "O'Neil Films", ""],
            },
        )
        for film, budget in enumerate(_MONEY_SAMPLES)
    ]
    pages += [
        make_film_page(1, {"title": "Other", "Budget": "$9 million", "Genre": "Noir"}),
        pages[2],
        make_film_page(
            30,
            {
                "Writer(s)": "a",
                "Screenplay by": "b",
                "Story by": "c",
                "Directed by": None,
            },
        ),
        make_film_page(
            31,
            {
                "Released": "2001",
                "Release Date": "2002",
                "Release date": "2003",
                "Length": 5,
            },
        ),
        make_film_page(32, {"No. of episodes": None}),
        make_film_page(
            33,
            {
                "French": None,
                "Hangul": ["가", "나"],
                "McCune-Reischauer": "가",
                "french": "x",
            },
        ),
        make_film_page(
            34, {"Starring": ["a", None, 3, 2.5, True, ["b"], {"k": "v", "a": 1.0}]}
        ),
        make_film_page(43, {"title": ["Two", "Parts: "], "Running time": 90.0}),
        make_film_page(
            35,
            {
                "": "nameless",
                "a.b": "$1,000",
                "`": "May 1999",
                "${x}": "y",
                "it's\\": "Ω",
            },
        ),
        make_film_page(
            36,
            {
                "imdb_id": "own",
                "alt_titles": "own",
                "record_pos": 1,
                "attrs": 2,
                "title": "",
            },
        ),
        make_film_page(
            37,
            {
                "imdb_link": ["see", "tt00000379"],
                "url": make_film_page(36)["url"],
                "title": " ",
            },
        ),
        make_film_page(
            38, {"imdb_link": None, "title": " FILM 4 (film) ", "year": 2001, "url": ""}
        ),
        make_film_page(
            39,
            {"imdb_link": "TT0000039", "title": "Fi𠁂m 5", "year": "1999", "url": ""},
        ),
        {"Directed by": "x", "title": "Film", "year": 2000},
        {"Directed by": "x", "title": "Film 12", "year": "c. 2000"},
        {"Directed by": "x", "title": "(film)", "year": 2000},
        {"directed by": "x", "imdb_link": make_imdb_id(40), "note": "Director"},
        {},
    ]
    texts = [
        json.dumps(page, ensure_ascii=index % 2 == 0)
        for index, page in enumerate(pages)
    ]
    valid_json = json.dumps(make_film_page(41))
    return texts + [
        valid_json[:-1]
        + ', "title": "Last wins", "Budget": "$1 million", "Budget": null}',
        f" \n{json.dumps(make_film_page(42), indent=1)}\n",
        valid_json[:-1],
        f"{valid_json} junk",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "",
        "null",
        "5",
        '"text"',
    ]


def _make_catalog_rows() -> list[dict]:
    companies = """[{'name': 'Reel'}, {'name': "O'Neil Films"}, {'name': ' Other'}, {'name': ''}]"""
    rows = [
        make_catalog_row(
            film,
            budget=["0", "2500000"][film % 2],
            revenue=["0", None, "1.5e9"][film % 3],
            runtime=["0", "102", "", "-3"][film % 4],
            release_date=["2000-05-05", "1960-06-15", "2014-01-01", None, "1999-01-01"][
                film % 5
            ],
            overview=_TEXT_SAMPLES[film % len(_TEXT_SAMPLES)],
            production_companies=[companies, "[]", None, "'name': 'cut"][film % 4],
            vote_average=str(film % 10),
            vote_count=str(film),
        )
        for film in range(42)
    ]
    for column in ("budget", "vote_count", "popularity"):
        rows += [
            make_catalog_row(50 + n, **{column: text})
            for n, text in enumerate(_NUMBER_SAMPLES)
        ]
    rows += [
        make_catalog_row(80 + n, release_date=text)
        for n, text in enumerate(_ISO_DATE_SAMPLES)
    ]
    return rows + [
        rows[3],
        make_catalog_row(4, title="Film 4 (remake)"),
        make_catalog_row(5, imdb_id=make_imdb_id(6)),
        make_catalog_row(7, imdb_id=make_imdb_id(999)),
        make_catalog_row(8, id=None, title=""),
        make_catalog_row(90, imdb_id="0", video="True"),
        make_catalog_row(91, imdb_id="0", video="true"),
        make_catalog_row(92, imdb_id=None, video=None),
        make_catalog_row(93, imdb_id=""),
        make_catalog_row(94, adult="True"),
        make_catalog_row(95, adult="False "),
        make_catalog_row(96, adult=None),
        make_catalog_row(
            97, adult=" shifted prose", budget="/poster.jpg", release_date="junk"
        ),
    ]


def _make_rating_rows() -> list[tuple]:
    rng = random.Random(2)
    rows = [
        (
            rng.randrange(30),
            rng.choice([0, 0, 0, *range(-1, 9), 51, 94, 500]),
            rng.randint(1, 10) / 2,
            rng.randrange(1_640_000_000, 1_700_000_000),
        )
        for _ in range(500)
    ]
    ratings = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 2.75, 5.5, 1e-7]
    times = [
        None,
        0,
        1,
        -1,
        1_700_000_000_000,
        4_102_444_799,
        4_102_444_800,
        -62_135_596_800,
        -62_135_596_801,
        253_402_300_799,
        253_402_300_800,
        2**63 - 1,
        -(2**63),
        1_672_531_200,
    ]
    rows += [(1, 2, rating, 1_650_000_000) for rating in ratings]
    rows += [(2, 3, 4.0, timestamp) for timestamp in times]
    return rows + [
        rows[0],
        (None, 600, 3.0, 5),
        (3, None, 3.25, 5),
        (4, 601, 1.0, 5),
        (None,) * 4,
    ]


def _make_record_files() -> list[str | None]:
    valid_json = json.dumps(
        [
            make_film_page(100, {"Cast": ["Bo"]}),
            {},
            make_film_page(1, {"title": "Late"}),
            make_film_page(90),
        ]
    )
    return [
        valid_json,
        json.dumps(
            [
                make_film_page(100, {"title": "Later"}),
                make_film_page(101, {"Release date": "2005"}),
            ],
            indent=1,
        ),
        valid_json,
        '[{"a": 1, "a": [2, null], "A": null, "\\u0062 ": {"c": true}}]',
        json.dumps([make_film_page(999), make_film_page(102, {"imdb_link": None})]),
        " [ ] ",
        valid_json[:-1],
        valid_json + valid_json,
        "[{}, 5]",
        "[{}, null]",
        "[[{}]]",
        json.dumps(make_film_page(103)),
        "null",
        "",
        " ",
        None,
        None,
        ERROR_PAGE,
    ]


def _make_catalog_files() -> list[str | None]:
    free_text_rows = [
        make_catalog_row(110 + n, overview=text, vote_count="7")
        for n, text in enumerate(_TEXT_SAMPLES)
    ]
    revisions = [
        make_catalog_row(100),
        make_catalog_row(100, title=None, budget="0"),
        make_catalog_row(101, release_date="1950-01-01"),
        make_catalog_row(0, imdb_id=make_imdb_id(998)),
        make_catalog_row(2, budget="many"),
        make_catalog_row(3, adult="True"),
        make_catalog_row(9, id="junk"),
        make_catalog_row(100, id=None),
        make_catalog_row(10, id=" +10 ", imdb_id=make_imdb_id(90)),
    ]
    ragged_csv = (
        f'{CATALOG_HEADER}\n\n\r\nFalse,"",5\n cut,off\n \n""\n,\n#x{",y" * 30}\nlast\r'
    )
    return [
        make_catalog_csv(revisions + free_text_rows),
        make_catalog_csv(
            [make_catalog_row(100, title="Newest"), *free_text_rows], "\r\n"
        ),
        ragged_csv,
        ragged_csv,
        CATALOG_HEADER,
        f"{CATALOG_HEADER},extra\nFalse",
        f"\n{CATALOG_HEADER}\nFalse",
        make_catalog_csv(revisions).partition("\n")[2],
        "\ufeff" + make_catalog_csv(revisions),
        "",
        None,
        ERROR_PAGE,
    ]


def _make_rating_files() -> list[str | None]:
    lines = [
        RATINGS_HEADER,
        "1,100,4,1710039599",
        "1,100,4.0,1710039599",
        "1,100,4.5,1710039599",
        ",,,",
        "",
        "1,2,3",
        "1,2,3,4,5",
        " 1,2,3,4",
        '"1",2,3,4',
        "1.0,2,3,4",
        "1,2,.5,4",
        "1,2,1e1,4",
        RATINGS_HEADER,
        f"{'9' * 18},-007,-0.0,0",
        f"{'9' * 19},1,1,1",
        "2,3,1,4102444799",
        "2,0,5,1",
        "5,100,,1710039600",
        "6,100,2.75,1709953200",
        "+1,2,3,4",
    ]
    return [
        "\n".join(lines) + "\n",
        "\r\n".join(lines),
        "\n".join(lines) + "\n",
        RATINGS_HEADER,
        f"{RATINGS_HEADER}\r\n7,7,1,7\r\n8,8,1,8\r",
        f"{RATINGS_HEADER}\r9,9,1,9",
        f"{RATINGS_HEADER}\n9,9,2,9\r\r\n9,9,3,9\r\n",
        "\n".join(lines[1:]),
        "",
        None,
        ERROR_PAGE,
    ]
