"""Inputs shared by the jobs: the named tables of a data folder and the dictionaries
derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.geo import build_business_areas
from adpulse.operators.tags import Tagger, default_taggers
from adpulse.sources.dictionaries import app_dictionary_from_catalog, device_dictionary
from adpulse.sources.tables import read_log_table, read_table


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    @property
    def ad_log(self) -> DataFrame:
        return read_log_table(self.spark, self.dir)

    def app_dict(self, layout: str = "colon") -> DataFrame:
        return app_dictionary_from_catalog(self.app_catalog, layout)

    def device_dict(self) -> DataFrame:
        return device_dictionary(self.device_codes)

    def business_areas(self) -> DataFrame:
        return build_business_areas(self.geo_responses)

    def taggers(self, stop_words: bool = False, device: bool = False) -> list[Tagger]:
        """The default tagger set over this folder's dictionaries (colon app dictionary,
        business areas from the stored geocoder answers)."""
        return default_taggers(
            self.app_dict("colon"),
            self.business_areas(),
            stop_words=self.stop_words if stop_words else None,
            device_dict=self.device_dict() if device else None,
        )
