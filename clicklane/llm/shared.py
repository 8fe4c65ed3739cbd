"""What the corpus operators share: the definition of a word, tables written between steps, and sums of arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklane.sources.tables import fresh_dir

#: Words are runs of anything but these characters. ``bytes.split()`` without
#: arguments splits UTF-8 text at exactly the same six.
SPACES = " \t\n\v\f\r"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared folder, and read back.

    Later steps then read the rows instead of computing them again, also
    after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def total_arrays(parts: DataFrame, key: str, column: str, kind: str) -> dict[object, list]:
    """For each value of ``key``, the sum of the arrays in ``column``, element by element, as numbers of type ``kind``.

    For a few short arrays from each partition. They are summed on the cluster;
    only the totals, one array for each key, come to the driver.
    """
    places = parts.select(key, F.posexplode(column).alias("place", "value"))
    totals: dict[object, dict[int, object]] = {}
    for name, place, total in places.groupBy(key, "place").agg(F.sum(F.col("value").cast(kind))).collect():
        totals.setdefault(name, {})[place] = total
    return {name: [values[i] for i in range(len(values))] for name, values in totals.items()}
