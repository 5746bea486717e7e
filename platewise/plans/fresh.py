"""A fresh build: every table of the warehouse derived from landed data.

All attributes are lazy DataFrames over one shared lineage, so a caller pays
only for what it reads, and Catalyst prunes columns and pushes filters down
to the landing scans.  Building all batches at once gives the same tables as
running the hourly job batch after batch: dimensions keep the latest batch a
name occurs in, the fact and sources are unions over batches, and summaries
are rebuilt from the whole fact.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import clean, ingest, rankings, reports, star, summaries
from platewise.session import materialize
from platewise.sources import landing, tables


class FreshBuild:
    """The warehouse over the given landing listing and landing lines."""

    def __init__(self, files: DataFrame, rows: DataFrame, share: str | None = None,
                 restaurant: str | None = None):
        self.listing = files
        self.lines = rows
        self.share = share
        self.restaurant = restaurant

    def shared(self, what: str = "pairs", restaurant: str | None = None) -> "FreshBuild":
        """The same build with one intermediate materialised once.

        ``"pairs"`` suits reports that read several summaries; ``"staged"``
        suits reports that also read the fact and the dimensions, which then
        all derive from one parse of the landing lines (and one set of ids).
        With a ``restaurant``, only its sales are staged.
        """
        return FreshBuild(self.listing, self.lines, what, restaurant)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "FreshBuild":
        """From landed tables or from a landing folder of CSV files."""
        return cls(*tables.landing_source(spark, root))

    # Ingest -----------------------------------------------------------------
    @cached_property
    def file_count(self) -> int:
        return self.listing.count()

    @cached_property
    def candidates(self) -> DataFrame:
        return landing.for_every_task(landing.candidate_files(self.listing), self.file_count)

    @cached_property
    def records(self) -> DataFrame:
        return landing.file_records(self.lines)

    @cached_property
    def tokens(self) -> DataFrame:
        return landing.tokenized_records(self.lines, self.candidates)

    @cached_property
    def parsed(self) -> DataFrame:
        return landing.parse_records(self.candidates, self.tokens)

    @cached_property
    def validated(self) -> DataFrame:
        return ingest.validate_files(self.candidates, self.parsed)

    @cached_property
    def manifest(self) -> DataFrame:
        return ingest.load_manifest(self.validated)

    @cached_property
    def raw(self) -> DataFrame:
        return ingest.load_raw(landing.for_every_task(self.manifest, self.file_count), self.parsed)

    @cached_property
    def staged(self) -> DataFrame:
        staged = reports.filter_restaurant(clean.clean_sales(self.raw), self.restaurant)
        return materialize(staged) if self.share == "staged" else staged

    # Star schema ------------------------------------------------------------
    @cached_property
    def dim_restaurant(self) -> DataFrame:
        return star.name_dimension(self.staged, "restaurant_name")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.name_dimension(self.staged, "first_name")

    @cached_property
    def dim_food(self) -> DataFrame:
        return star.name_dimension(self.staged, "food_name")

    @cached_property
    def dim_source(self) -> DataFrame:
        return star.source_dimension(self.staged)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_rows(self.staged)

    # Summaries --------------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        """Sales per restaurant and food, and per restaurant and customer, stored once."""
        return materialize(summaries.pairs_from_staged(self.staged))

    def _sales(self, by_food: bool) -> DataFrame:
        """What a summary adds up: the shared pairs, or staged sales directly."""
        if self.share == "pairs":
            return self.pairs.where(F.col("by_food") == by_food)
        return summaries.single_sales(self.staged)

    @cached_property
    def restaurant_visits(self) -> DataFrame:
        return summaries.restaurant_visits(self._sales(by_food=False))

    @cached_property
    def restaurant_earnings(self) -> DataFrame:
        return summaries.restaurant_earnings(self._sales(by_food=True))

    @cached_property
    def food_sales(self) -> DataFrame:
        return summaries.food_sales(self._sales(by_food=True))

    @cached_property
    def customer_visits(self) -> DataFrame:
        return summaries.customer_visits(self._sales(by_food=False))

    # Reports ----------------------------------------------------------------
    def kpi_panel(self, restaurant: str | None = None) -> DataFrame:
        return reports.kpi_panel(self.restaurant_visits, self.restaurant_earnings, self.food_sales,
                                 self.customer_visits, restaurant)

    def most_popular_dish(self) -> DataFrame:
        return rankings.top_food_per_restaurant(self.food_sales)
