"""Run a Python function over every text of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from marketstream.session import run_dir

#: Rows sent to a Python worker at a time.  Texts may be long, so batches are short.
BATCH_ROWS = 500


def short_batches(df: DataFrame, rows: int = BATCH_ROWS) -> None:
    """Make the session send at most ``rows`` rows to Python at a time."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def annotate(df: DataFrame, keep: Sequence[str], text: str, fields: Sequence[StructField],
             start: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """The columns ``keep`` and, for each text, the values of ``fields``.

    ``start`` runs once per task and returns the function of one text.  A null
    text counts as empty.  A kept column named like a new one gives way to it.
    """
    short_batches(df)
    new = {f.name for f in fields}
    keep = [c for c in keep if c not in new]
    schema = StructType([df.schema[c] for c in keep] + list(fields))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = start()
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [of_text(x or "") for x in batch.column(len(keep)).to_pylist()]
            columns = [batch.column(k).cast(arrow.field(k).type) for k in range(len(keep))]
            columns += [pa.array(values, arrow.field(len(keep) + k).type) for k, values in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.select(*keep, df[text].alias("_text")).mapInArrow(run, schema)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in a new folder below the shared one.

    Like a checkpoint it cuts the lineage.  It is also compressed, and it doesn't
    hand the optimizer the constraints of all earlier steps, which make the
    planning of loops take ever longer.  The folder may go once the results that read it are saved.
    """
    path = run_dir(df.sparkSession, "corpus_tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
