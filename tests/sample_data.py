"""Small synthetic tables of reviews, apps and files for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starphrase.sources.tables import SCHEMAS

HEADER = "review_id,author_id,content,score,thumbs_up,app_version,posted_at"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NOON = datetime(2025, 7, 10, 12)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def reviews(spark: SparkSession, rows) -> DataFrame:
    """Create a reviews DataFrame from dicts, with sequential IDs by default."""
    return table(
        spark,
        SCHEMAS["reviews"],
        [{"unique_id": n, "review_id": n} | row for n, row in enumerate(rows)],
    )


def feed(spark: SparkSession, rows) -> DataFrame:
    """Create a review feed DataFrame from dicts, with sequential IDs by default."""
    records = [
        {"delivery_id": n, "review_id": n, "fetched_at": NOON} | row
        for n, row in enumerate(rows)
    ]
    return table(spark, SCHEMAS["review_feed"], records)


def review(
    content: str | None, score: object = 1, app: str | None = "Notes", **others
) -> dict:
    """Build a single review record as a dict."""
    return {
        "content": content,
        "score": None if score is None else str(score),
        "app_name": app,
    } | others


def word(number: int) -> str:
    """Return a unique synthetic word for the given number."""
    return "w" + str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def _make_edge_case_reviews() -> list[dict]:
    shared_text = " ".join(word(number % 12 + number // 12) for number in range(75))
    texts = [
        None,
        "",
        "!!! 5",
        "x",
        "x y",
        "İstanbul \N{KELVIN SIGN}elvin café",
        "doesn't work.\nNever good, not bad!",
    ]
    scores = [
        None,
        "",
        "1",
        " 5 ",
        "+1.",
        "\t005.9\n",
        "5\n\n",
        "-0",
        "17",
        ".5",
        "1e0",
        "2147483648",
        "５",
    ]
    apps = [
        None,
        "",
        " Zorvane ",
        'Quote",%0AComma',
        "Line\nbreak",
        "a%20b%zz",
        "100%2520",
        "Kn%F6r+",
        "ZORVANE",
    ]
    versions = [None, "1.9.0", "1.10.0", "01.9.0", "1.10.0\n", "1234567890.0.0", "2.0"]
    timestamps = [
        None,
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2024, 3, 1),
        datetime(2024, 10, 6, 2, 30),
    ]
    mixed_rows = [
        review(
            texts[n % 7],
            scores[n % 13],
            apps[n % 9],
            app_version=versions[n // 7 % 7],
            posted_at=timestamps[n % 4],
        )
        | {
            "review_id": [None, -n, n % 5][n % 3],
            "thumbs_up": [None, -1, 2**31 - 1][n // 3 % 3],
        }
        for n in range(200)
    ]
    near_duplicates = [
        review(f"{word(900 + n)} {shared_text}", 5, review_id=1000 + n % 6)
        for n in range(8)
    ]
    repeated_word_rows = [
        review("good " * (40 + n), 5, review_id=2000 + n) for n in range(7)
    ]
    return [
        {"unique_id": -1 - n} | row
        for n, row in enumerate(mixed_rows + near_duplicates + repeated_word_rows)
    ]


def _make_edge_case_deliveries() -> list[dict]:
    hour_offsets = [0, 24, 48.001, 72, 120, 96.0005, -4000]
    burst = [
        review(
            "Fresh glitch, fresh glitch: won't sync. CRASH  loop",
            1,
            "Zorvane%20Chat",
            review_id=n % 5,
        )
        | {"posted_at": NOON + timedelta(hours=offset)}
        for n, offset in enumerate(hour_offsets)
    ]
    ties = [
        review(
            f"tied {word(n)}", n, [None, "Notes"][n % 2], review_id=7, posted_at=NOON
        )
        for n in range(1, 5)
    ]
    undated = [review("time unknown", score, review_id=1000) for score in (1, None)]
    rows = [
        {"delivery_id": -1 - n, "fetched_at": NOON - timedelta(hours=n)} | row
        for n, row in enumerate(burst + ties + undated)
    ]
    return rows + rows[::2]


def _make_edge_case_files() -> list[dict]:
    record = "1,2,fine tool,5,3,1.0.0,2024-03-01 12:00:00"
    edge_case_records = [
        '3,+4,"two\nlines, ""quoted"" \\",4.7,1.2K, 1.0 ,yesterday',
        '9223372036854775808,007,"",n/a,2147483648,,2024-02-30 12:00:00',
        "5,6,short",
        " ",
        f"{record},surplus",
        "#7,8, padded ,5.,-1,x,2024-10-06 02:30:00",
    ]
    bodies = {
        "odd/My App.csv": "\n\n".join([HEADER, record, *edge_case_records]),
        "odd/deeper/100% A+B, Café's!.csv": "\r\n".join(
            [BOM + HEADER, *edge_case_records, "", ""]
        ),
        "odd/x.csv.old.csv": f"\n{HEADER}\n{record}\n{HEADER}\n",
        "_odd/_Hidden~5F.csv": '"' + HEADER.replace(",", '","') + f'"\n{record}',
        "../.Game: Part 2.csv": f"{HEADER}\n{record}",
        "odd/Header only.csv": HEADER,
        "odd/Cut short.csv": f"{HEADER}\r",
        "odd/Empty.csv": "",
        "odd/Blank.csv": f"{BOM}\r\n\r\n",
        "odd/Upper.csv": f"{HEADER.upper()}\n{record}",
        "odd/Trailing comma.csv": f"{HEADER},\n{record}",
        "odd/Unfinished.csv.tmp": f"{HEADER}\n{record}",
    }
    return [
        {"file_path": path, "arrived_at": NOON, "body": body}
        for path, body in bodies.items()
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    """Copy a directory of tables, adding nulls, ties, duplicates, malformed values and edge-case names."""
    extra_rows = {
        "reviews": _make_edge_case_reviews(),
        "review_feed": _make_edge_case_deliveries(),
        "review_files": _make_edge_case_files(),
        "stop_words": [
            {"word": entry, "list_name": "domain"}
            for entry in ("THE", "Tool", " bad", "", "it's", "\\")
        ],
        "watchlist": [
            {"priority": n, "pattern": text}
            for n, text in ((-2, "R+"), (-1, "%"), (0, "_"), (9, ""))
        ],
        "apps": [
            {"title": "a b%zz", "category": None},
            {"title": "100%20", "category": "odd"},
        ],
        "app_releases": [
            {"app_name": "ZORVANE", "app_version": "1.0", "released_at": ts}
            for ts in (None, NOON, NOON)
        ],
        "issue_terms": [
            {"term": term, "theme": theme, "kind": "technical"}
            for term, theme in (
                ("Doesn't work", "a/b=c"),
                ("fresh glitch fresh glitch won", "007"),
                ("glitch", ""),
            )
        ],
    }
    for name, rows in extra_rows.items():
        base = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([base, pa.Table.from_pylist(rows, base.schema)]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
