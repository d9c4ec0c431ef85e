"""Sink-side record shaping and idempotent delivery: console lines, search documents, and a
keyed upsert of the last value per sensor.

Shaping (what each delivered record looks like) is kept apart from transport (how it gets
there), so the shapes are plain DataFrames that can be checked, and the transports are thin
writers around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riverkit.functions import jvm_double_text

# Search index and document type the readings go to.
READING_INDEX = "sensor"
READING_DOC_TYPE = "doc"


def labelled_line(fields: list[Column], label: str | None = None) -> Column:
    """``label> (a,b,c)``, or ``(a,b,c)`` without a label; nulls print as ``null``."""
    body = F.concat(F.lit("("), F.concat_ws(",", *[F.coalesce(f, F.lit("null")) for f in fields]), F.lit(")"))
    return body if label is None else F.concat(F.lit(f"{label}> "), body)


def print_labelled(readings: DataFrame, label: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Readings as console lines ``label> (id,timestamp,temperature)``: ``(*keep, line)``."""
    keep = ["seq"] if keep is None else keep
    fields = [F.col("id"), F.col("timestamp").cast("string"), jvm_double_text(F.col("temperature"))]
    return readings.select(*keep, labelled_line(fields, label).alias("line"))


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "error") -> None:
    """Write one text line per row to the files of a folder, by default a new one."""
    lines.select(column).write.mode(mode).text(path)


def reading_documents(readings: DataFrame, keep: list[str] | None = None, index: str = READING_INDEX) -> DataFrame:
    """One JSON document per reading with a temperature: ``(*keep, index, doc)``.

    ``doc`` is ``{"sid":...,"temperature":...,"timestamp":...}`` with every value a string:
    the id, the temperature as the JVM prints it and the epoch seconds. Documents carry no
    id, so delivering a batch twice duplicates them.
    """
    keep = ["seq"] if keep is None else keep
    doc = F.to_json(F.struct(
        F.col("id").alias("sid"),
        jvm_double_text(F.col("temperature")).alias("temperature"),
        F.col("timestamp").cast("string").alias("timestamp"),
    ))
    return readings.where(F.col("temperature").isNotNull()).select(*keep, F.lit(index).alias("index"), doc.alias("doc"))


def bulk_lines(documents: DataFrame, doc_type: str = READING_DOC_TYPE, id_col: str | None = None) -> DataFrame:
    """Search bulk-API request lines (action line, then source line) as one ``value`` column."""
    meta = F.struct(
        F.col("index").alias("_index"), F.lit(doc_type).alias("_type"),
        *([F.col(id_col).cast("string").alias("_id")] if id_col else []),
    )
    action = F.to_json(F.struct(meta.alias("index")))
    return documents.select(F.concat(action, F.lit("\n"), F.col("doc")).alias("value"))


def last_values(
    rows: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
) -> DataFrame:
    """Per key, the row with the largest ``order``: ``(key, order, value)``, value as given
    (null or NaN included). A combinable aggregate, so a hot key is pre-aggregated."""
    return rows.groupBy(key).agg(F.max(order).alias(order), F.max_by(value, order).alias(value))


def upsert_last_values(
    table: DataFrame,
    rows: DataFrame,
    table_key: str = "sensor",
    table_value: str = "temp",
    key: str = "id",
    order: str = "seq",
    value: str = "temperature",
) -> DataFrame:
    """The table after applying ``rows`` in ``order`` as updates-or-inserts by key.

    A key with rows holds its last row's value; any other key keeps its old value. Applying
    the same rows again changes nothing. One shuffle join of the table with the per-key last
    values, which are at most one row per key.
    """
    latest = last_values(rows, key, order, value).select(
        F.col(key).alias(table_key), F.col(value).alias("__new"), F.lit(True).alias("__hit")
    )
    merged = table.select(table_key, table_value).join(latest, on=table_key, how="full_outer")
    return merged.select(
        table_key,
        F.when(F.col("__hit"), F.col("__new")).otherwise(F.col(table_value)).alias(table_value),
    )


def jdbc_upsert_statements(table: str, key: str, value: str, staging: str) -> list[str]:
    """Set-based upsert from a staging table, run in one transaction: update matched keys,
    then insert the missing ones. Portable across databases without ``MERGE``."""
    return [
        f"UPDATE {table} SET {value} = (SELECT s.{value} FROM {staging} s WHERE s.{key} = {table}.{key}) "
        f"WHERE {key} IN (SELECT {key} FROM {staging})",
        f"INSERT INTO {table} ({key}, {value}) SELECT s.{key}, s.{value} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})",
    ]


def jdbc_upsert_batch(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    key: str = "sensor",
    value: str = "temp",
    order: str = "seq",
    row_key: str = "id",
    row_value: str = "temperature",
) -> None:
    """``foreachBatch`` body: keep one row per key (its last), stage it with a bulk JDBC
    write, then apply the upsert statements in a single transaction on the driver's
    connection. Replaying a batch rewrites the same values, so it changes nothing."""
    latest = last_values(batch, row_key, order, row_value).select(
        F.col(row_key).alias(key), F.col(row_value).alias(value)
    )
    staging = f"{table}_staging"
    latest.write.mode("overwrite").jdbc(url, staging, properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in jdbc_upsert_statements(table, key, value, staging):
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
