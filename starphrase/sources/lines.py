"""Parse CSV records from lines of text, using the same grammar regardless of file size.

A quote opens a quoted field only at the start of a field, is escaped by doubling inside one, and is literal elsewhere.
Quoted fields may contain commas and line breaks. An unclosed quote is literal, so it cannot consume the rest of a file.

Spark splits files at line boundaries, and parsing a line depends on whether it starts inside quotes. A first pass
over the files that may be split computes each split's final quote state for both initial states, which determines
how the next split starts. Each task then assembles its own records, and only those that cross a boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName, as_column
from starphrase.functions.fields import matches
from starphrase.settings import scoped_settings, filter_unset_settings
from starphrase.workers import map_batches
from starphrase.workspace import keep

QUOTED_TEXT = '(?:[^"]++|"")*+'
CLOSED_FIELD = f'(?:"{QUOTED_TEXT}"|(?!"))[^,]*+'
CLOSED_RECORD = f"{CLOSED_FIELD}(?:,{CLOSED_FIELD})*+"
MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"


def strip_line_ending(line: ColumnOrName) -> Column:
    """Strip the trailing CR left by splitting CRLF-terminated text on LF."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record with no line ending into unquoted, untrimmed fields. Empty fields become null."""

    def parse_field(field: Column) -> Column:
        quoted_pattern = rf'(?s)\A"({QUOTED_TEXT})"(.*)'
        unescaped = F.replace(
            F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2))
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"') & field.rlike(quoted_pattern), unquoted)
            .otherwise(field)
        )

    field_pattern = F.lit(f',((?:"{QUOTED_TEXT}")?[^,]*+)')
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), field_pattern, 1),
        parse_field,
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble non-blank records from a text file scan, returning ``source_uri``, ``record`` and ``is_header``."""
    spark = lines.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    may_be_split = F.col("_metadata.file_size") > min(
        conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes()
    )
    large_files = _with_quote_states(lines.filter(may_be_split))
    small_files = _with_quote_states(lines.filter(~may_be_split))
    # Both passes must see the same splits, even if executors are added or removed between them.
    with scoped_settings(
        spark,
        filter_unset_settings(
            spark, {MIN_SCAN_TASKS: spark.sparkContext.defaultParallelism}
        ),
    ):
        splits_in_quotes = spark.sparkContext.broadcast(
            _find_splits_inside_quotes(large_files)
        )
        schema = "source_uri string, split bigint, line bigint, text string, opens boolean, closes boolean, leads boolean"
        fragments = map_batches(
            large_files.unionByName(small_files),
            lambda batches: _build_record_fragments(batches, splits_in_quotes.value),
            schema,
        )
        fragments = keep(fragments, "records")

    is_complete = F.col("opens") & F.col("closes")
    records = (
        fragments.filter(is_complete)
        .drop("opens", "closes")
        .unionByName(_merge_record_fragments(fragments.filter(~is_complete)))
    )
    records = records.withColumn("record", strip_line_ending("text")).filter(
        F.col("record") != ""
    )
    # Only a split's first complete record, or one merged from fragments, can be the file's header.
    is_first = (
        F.row_number().over(Window.partitionBy("source_uri").orderBy("split", "line"))
        == 1
    )
    header_candidates = keep(
        records.filter("leads").select(
            "source_uri", "record", is_first.alias("is_header")
        ),
        "records",
    )
    data_records = fragments.filter(is_complete & ~F.col("leads")).select(
        "source_uri", strip_line_ending("text").alias("record")
    )
    return header_candidates.unionByName(
        data_records.withColumn("is_header", F.lit(False))
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes, for both initial states (outside and inside quotes)."""
    line = F.col("value")
    return lines.select(
        F.col("_metadata.file_path").alias("source_uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.make_valid_utf8(line).alias("text"),
        (line.contains('"') & ~matches(line, CLOSED_RECORD)).alias("from_outside"),
        (
            ~line.contains('"') | ~matches(F.concat(F.lit('"'), line), CLOSED_RECORD)
        ).alias("from_inside"),
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            stops = np.union1d(
                *[
                    pc.run_end_encode(batch[name]).run_ends
                    for name in ("source_uri", "split")
                ]
            ).tolist()
            yield from (batch[start:stop] for start, stop in zip([0, *stops], stops))

    return groupby(
        slice_batches(),
        key=lambda batch: (batch["source_uri"][0].as_py(), batch["split"][0].as_py()),
    )


def _ends_inside_quotes(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves, toggles or unconditionally sets the state."""
    from_outside, from_inside = (
        np.append(starts_in_quotes, batch[name])
        for name in ("from_outside", "from_inside")
    )
    last_set_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(from_outside)), 0)
    )
    n_toggles = np.cumsum(from_outside & ~from_inside)
    return (
        from_outside[last_set_idx] ^ ((n_toggles - n_toggles[last_set_idx]) % 2 == 1)
    )[1:]


def _find_splits_inside_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """Find the splits that start inside quotes. Collects one row per split; the driver already lists every split."""

    def compute_end_states(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (uri, split), split_batches in _group_by_split(batches):
            states: Sequence[bool] = (False, True)
            for batch in split_batches:
                states = [
                    bool(_ends_inside_quotes(batch, state)[-1]) for state in states
                ]
            yield pa.record_batch(
                {"uri": [uri], "split": [split], "ends_inside": [states]}
            )

    splits_in_quotes, in_quotes_by_uri = set(), {}
    for uri, split, end_states in sorted(
        map_batches(
            lines,
            compute_end_states,
            "uri string, split bigint, ends_inside array<boolean>",
        ).collect()
    ):
        if in_quotes_by_uri.setdefault(uri, False):
            splits_in_quotes.add((uri, split))
        in_quotes_by_uri[uri] = end_states[in_quotes_by_uri[uri]]
    return splits_in_quotes


def _build_record_fragments(
    batches: Iterable[pa.RecordBatch], splits_in_quotes: set[tuple[str, int]]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines within a batch, flagging whether the fragment ``opens`` and ``closes`` it."""
    for (uri, split), split_batches in _group_by_split(batches):
        in_quotes = (uri, split) in splits_in_quotes
        n_lines = 0
        n_records = 0
        for batch in split_batches:
            ends_in_quotes = _ends_inside_quotes(batch, in_quotes)
            offsets = np.concatenate(
                [[0], 1 + np.flatnonzero(~ends_in_quotes[:-1]), [len(batch)]]
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["text"]),
                pa.scalar("\n", batch["text"].type),
            )
            opens = (offsets[:-1] > 0) | (not in_quotes)
            closes = ~ends_in_quotes[offsets[1:] - 1]
            is_record = (
                opens & closes & ~np.array(pc.is_in(texts, pa.array(["", "\r"])))
            )
            columns = {
                "source_uri": pa.repeat(uri, len(texts)),
                "split": pa.repeat(split, len(texts)),
                "line": n_lines + offsets[:-1],
                "text": texts,
                "opens": opens,
                "closes": closes,
                "leads": n_records + np.cumsum(is_record) == 1,
            }
            yield pa.record_batch(columns).filter(is_record | ~opens | ~closes)
            in_quotes = ends_in_quotes[-1]
            n_lines = n_lines + len(batch)
            n_records = n_records + is_record.sum()


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into records. If a quote is never closed, each line becomes a separate record."""
    file_window = Window.partitionBy("source_uri").orderBy("split", "line")
    numbered = fragments.withColumn("number", F.count_if("opens").over(file_window))
    is_closed = F.max("closes").over(Window.partitionBy("source_uri", "number"))
    lines = numbered.withColumn("is_closed", is_closed).select(
        "*", F.posexplode(F.split("text", "\n")).alias("offset", "value")
    )
    position = F.struct("split", (F.col("line") + F.col("offset")).alias("line"))
    records = lines.groupBy(
        "source_uri", "number", F.when(~F.col("is_closed"), position)
    ).agg(
        F.min(position).alias("first"),
        F.sort_array(F.collect_list(F.struct(position, "value")))["value"].alias(
            "values"
        ),
    )
    return records.select(
        "source_uri",
        "first.*",
        F.array_join("values", "\n").alias("text"),
        F.lit(True).alias("leads"),
    )
