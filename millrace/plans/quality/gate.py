"""Run a suite of data quality checks and persist the results."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from millrace.operators import checks
from millrace.plans.retail import EXPECTED_QUANTITY_RANGE
from millrace.schemas import BIGINT, BOOLEAN, STRING, record
from millrace.session import run_in_parallel, create_small_dataframe
from millrace.sources.tables import Namespace

REPORT_TABLE = "report"
_REPORT_SCHEMA = record(test_name=STRING, failures=BIGINT, passed=BOOLEAN)


@dataclass(frozen=True)
class QualityGateResult:
    """The number of failing rows or groups for each check."""

    failures: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.failures.values())


def run_quality_gate(
    suite: Mapping[str, DataFrame], results: Namespace
) -> QualityGateResult:
    """Run all checks, even if some fail. Write failing rows to one table per check and counts to ``report``."""

    def run_check(name: str) -> int:
        results.table(name).replace(suite[name])
        return results.read(name).count()

    failure_counts = dict(
        zip(
            suite,
            run_in_parallel(
                results.spark, [partial(run_check, name) for name in suite]
            ),
        )
    )
    report = [
        {"test_name": name, "failures": count, "passed": count == 0}
        for name, count in failure_counts.items()
    ]
    results.table(REPORT_TABLE).replace(
        create_small_dataframe(results.spark, report, _REPORT_SCHEMA)
    )
    return QualityGateResult(failure_counts)


def build_mart_checks(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> dict[str, DataFrame]:
    """Build checks for data issues that would drop, duplicate or misattribute sales in the mart."""
    return {
        "sale_unique": checks.unique_combination(
            sales, ["transaction_id", "event_time"]
        ),
        "sale_time_filled": checks.expression_is_true(sales, "event_time IS NOT NULL"),
        "sale_quantity_range": checks.accepted_range(
            sales, "quantity", *EXPECTED_QUANTITY_RANGE
        ),
        "sale_product_known": checks.relationships_where(
            sales, "product_id", products, "product_id"
        ),
        "sale_store_known": checks.relationships_where(
            sales, "store_id", stores, "store_id"
        ),
        "product_unique": checks.unique_combination(
            products.where("product_id IS NOT NULL"), ["product_id"]
        ),
        "store_unique": checks.unique_combination(
            stores.where("store_id IS NOT NULL"), ["store_id"]
        ),
        "store_location_not_empty": checks.not_empty_string(stores, "location"),
    }
