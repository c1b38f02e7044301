"""The model build: seed, staging views, zone dimension, facts and monthly revenue.

``ModelBuild`` builds each model of one run at most once, in dependency
order, storing tables under the run's folder and registering them in the
catalog.  :meth:`ModelBuild.build_all` also runs the declared checks after the
model they test; an error-level failure stops the models that depend on the
tested one and fails the run, while warnings are reported and the build goes on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fareline.plans.core import dim_zones, fact_fhv_trips, fact_trips, monthly_zone_revenue
from fareline.plans.quality import collect_check_results, run_checks
from fareline.plans.staging import stage_fhv_trips, stage_green, stage_yellow
from fareline.session import run_folder
from fareline.sinks.tables import publish_view, replace_table
from fareline.sources.tables import read_table, zone_seed

log = logging.getLogger(__name__)

# Which models each model reads; a failed error-level check blocks dependents.
DEPENDENCIES = {
    "taxi_zone_lookup": [],
    "stg_green_tripdata": [],
    "stg_yellow_tripdata": [],
    "stg_fhv_tripdata": [],
    "dim_zones": ["taxi_zone_lookup"],
    "fact_trips": ["stg_green_tripdata", "stg_yellow_tripdata", "dim_zones"],
    "fact_fhv_trips": ["stg_fhv_tripdata", "dim_zones"],
    "dim_monthly_zone_revenue": ["fact_trips"],
}


class BuildFailed(RuntimeError):
    """An error-level check failed; its dependent models were not built."""

    def __init__(self, failed: list[dict], results: list[dict]):
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']}" for r in failed)
        super().__init__(f"error-level checks failed: {names}")
        self.failed = failed
        self.results = results


class ModelBuild:
    """Builds the trip models of one run from the raw tables in ``data_dir``.

    Models are stored as replaced tables under ``folder`` (staging models are
    views) unless ``store_models`` is off.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None,
                 test_run: bool = False, store_models: bool | set[str] = True):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder or run_folder(spark, "models")
        self.test_run = test_run
        self.store_models = store_models
        self._models: dict[str, DataFrame] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as the replaced table ``name`` in this run's folder.

        ``store_models`` is true (store every model), false, or the set of
        model names to store.  A model that is not stored stays a lazy frame
        and Catalyst plans it together with the job that reads it.
        """
        wanted = (self.store_models if isinstance(self.store_models, bool)
                  else name in self.store_models)
        if not wanted:
            return df
        return replace_table(df, name, f"{self.folder}/{name}")

    def _once(self, name: str, make) -> DataFrame:
        if name not in self._models:
            self._models[name] = make()
        return self._models[name]

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def zone_seed(self) -> DataFrame:
        """The zone lookup stored as a catalog table, location id as a whole number."""
        return self._once("taxi_zone_lookup", lambda: self.store(
            zone_seed(self.raw("taxi_zone_lookup")), "taxi_zone_lookup"))

    def stg_green(self) -> DataFrame:
        return self._once("stg_green_tripdata", lambda: publish_view(
            stage_green(self.raw("green_tripdata"), self.test_run), "stg_green_tripdata"))

    def stg_yellow(self) -> DataFrame:
        return self._once("stg_yellow_tripdata", lambda: publish_view(
            stage_yellow(self.raw("yellow_tripdata"), self.test_run), "stg_yellow_tripdata"))

    def stg_fhv(self) -> DataFrame:
        return self._once("stg_fhv_tripdata", lambda: publish_view(
            stage_fhv_trips(self.raw("fhv_tripdata"), self.test_run), "stg_fhv_tripdata"))

    def dim_zones(self) -> DataFrame:
        return self._once("dim_zones", lambda: self.store(dim_zones(self.zone_seed()), "dim_zones"))

    def fact_trips(self) -> DataFrame:
        return self._once("fact_trips", lambda: self.store(
            fact_trips(self.stg_green(), self.stg_yellow(), self.dim_zones()), "fact_trips"))

    def fact_fhv_trips(self) -> DataFrame:
        return self._once("fact_fhv_trips", lambda: self.store(
            fact_fhv_trips(self.stg_fhv(), self.dim_zones()), "fact_fhv_trips"))

    def monthly_zone_revenue(self) -> DataFrame:
        return self._once("dim_monthly_zone_revenue", lambda: self.store(
            monthly_zone_revenue(self.fact_trips()), "dim_monthly_zone_revenue"))

    def build_all(self) -> list[dict]:
        """Build every model with its checks; return the graded check results.

        The staging views are published as views; the build itself reads one
        checkpointed copy of each (written once to the shared checkpoint
        folder), so the deduplication runs once per service for all the
        checks and facts that read it, and a lost executor costs no
        recomputation.  Raises :class:`BuildFailed` after building what it
        can when an error-level check fails.
        """
        results: list[dict] = []
        blocked: set[str] = set()

        def check(name: str, df: DataFrame) -> None:
            rows = collect_check_results(run_checks({name: df}, self.zone_seed()))
            results.extend(rows)
            if any(r["status"] == "error" for r in rows):
                blocked.add(name)

        def ready(name: str) -> bool:
            return not any(d in blocked for d in DEPENDENCIES[name])

        self.zone_seed()
        for name, df in self.materialized_staging().items():
            check(name, df)
        self.dim_zones()
        for name, make in (("fact_trips", self.fact_trips),
                           ("fact_fhv_trips", self.fact_fhv_trips)):
            if ready(name):
                make()
            else:
                blocked.add(name)
        if ready("dim_monthly_zone_revenue"):
            check("dim_monthly_zone_revenue", self.monthly_zone_revenue())
        else:
            blocked.add("dim_monthly_zone_revenue")
        self.store(self.spark.createDataFrame(results, _CHECK_SCHEMA), "check_results")
        failed = [r for r in results if r["status"] == "error"]
        if failed:
            raise BuildFailed(failed, results)
        return results

    def materialized_staging(self) -> dict[str, DataFrame]:
        """Publish the three staging views and return checkpointed copies of their rows.

        Later models of this build read the copies.
        """
        staged = {}
        for name, make in (("stg_green_tripdata", self.stg_green),
                           ("stg_yellow_tripdata", self.stg_yellow),
                           ("stg_fhv_tripdata", self.stg_fhv)):
            staged[name] = make().checkpoint(eager=True)
            self._models[name] = staged[name]
        return staged


_CHECK_SCHEMA = ("model string, column_name string, check_name string, severity string, "
                 "failures bigint, status string")


def run_zone_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the zone lookup as the catalog table ``taxi_zone_lookup`` and read it."""
    return ModelBuild(spark, data_dir, run_folder(spark, "zone_seed_load"),
                      store_models={"taxi_zone_lookup"}).zone_seed()


def run_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension table."""
    return ModelBuild(spark, data_dir, run_folder(spark, "dim_zones"),
                      store_models={"dim_zones"}).dim_zones()


def run_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the green and yellow trip fact table."""
    return ModelBuild(spark, data_dir, run_folder(spark, "fact_trips"),
                      store_models={"fact_trips"}).fact_trips()


def run_fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the FHV trip fact table."""
    return ModelBuild(spark, data_dir, run_folder(spark, "fact_fhv_trips"),
                      store_models={"fact_fhv_trips"}).fact_fhv_trips()


def run_dim_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the monthly zone revenue table; the models it reads stay lazy."""
    return ModelBuild(spark, data_dir, run_folder(spark, "dim_monthly_zone_revenue"),
                      store_models={"dim_monthly_zone_revenue"}).monthly_zone_revenue()


def run_trip_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole build with its checks; return the stored monthly revenue."""
    build = ModelBuild(spark, data_dir, run_folder(spark, "trip_models_build"))
    build.build_all()
    return spark.table("dim_monthly_zone_revenue")
