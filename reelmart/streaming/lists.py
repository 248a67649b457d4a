"""Streaming job that ingests staged CSV lists."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.lists.cleaning import clean_lists, stage_list_files
from reelmart.schemas import RANKED_LIST
from reelmart.streaming.job import StreamJob


class ListCleaner(StreamJob):
    """Conforms, cleans and stores each list. Lists arrive complete, so the job is stateless."""

    raw_table = "list_files"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lists = self._table("lists", RANKED_LIST, ["crawl_id", "list_rank"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stage_list_files(stream_df)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.lists.upsert(clean_lists(batch_df), version)

    def result(self) -> DataFrame:
        return self.lists.read()
