"""Streaming job that ingests raw dump lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelmart.catalog.dump_lines import (
    LINE_ORDER,
    QUARANTINED_LINE_SCHEMA,
    classify_lines,
    get_malformed_lines,
    title_lines,
)
from reelmart.schemas import BASICS_SCHEMA
from reelmart.streaming.job import StreamJob


class DumpIngester(StreamJob):
    """Maintains the latest record and line count per title, and quarantines malformed lines.

    Duplicate lines are counted once. A late line from an older dump is counted but does not
    overwrite newer data.
    """

    raw_table = "basics_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        title_schema = BASICS_SCHEMA | LINE_ORDER | {"line_count": "bigint"}
        self.titles = self._table("titles", title_schema, ["tconst"])
        self.quarantine = self._table(
            "quarantine", QUARANTINED_LINE_SCHEMA, ["line_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return classify_lines(stream_df)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.upsert(get_malformed_lines(batch_df), version)
        lines_df = title_lines(batch_df).selectExpr("*", "1L AS line_count")
        stored_df = self.titles.read_matching(
            lines_df.select("tconst").distinct(), before=version
        )
        fields = ", ".join(
            name for name in LINE_ORDER | BASICS_SCHEMA if name != "tconst"
        )
        latest_expr = expr(f"max(struct({fields})) AS latest")
        merged_df = (
            lines_df.unionByName(stored_df)
            .groupBy("tconst")
            .agg(latest_expr, expr("sum(line_count) AS line_count"))
        )
        self.titles.upsert(
            merged_df.selectExpr("tconst", "latest.*", "line_count"), version
        )

    def result(self) -> DataFrame:
        return self.titles.read()
