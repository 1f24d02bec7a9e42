"""Build monthly series and training and test sets from the order table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tillcast.jobs.reporting import TrainTestSplitReport, report_split
from tillcast.models.spec import DEFAULT_SPEC, ModelSpec
from tillcast.operators.cleaning import require_columns
from tillcast.operators.features import (
    TEST_MONTHS,
    feature_table,
    features_and_target,
    split_audit,
)
from tillcast.operators.keyed import Keys
from tillcast.operators.series import fill_gaps, monthly_totals, roll_up
from tillcast.sources.scratch import materialise
from tillcast.sources.tables import TableLike, as_table


@dataclass(frozen=True)
class FeatureSet:
    """Views over materialised monthly ``totals``; none of them rereads the order table."""

    totals: DataFrame
    keys: Keys
    test_months: int
    report: TrainTestSplitReport

    def table(self) -> DataFrame:
        """Return months after warm-up, with target, features, descriptive columns and ``split``."""
        return feature_table(
            fill_gaps(self.totals, self.keys), self.keys, self.test_months
        )

    def train(self) -> DataFrame:
        """Return the features and target for the training months."""
        return self._half("train")

    def test(self) -> DataFrame:
        """Return the features and target for the test months."""
        return self._half("test")

    def audit(self) -> DataFrame:
        """Return per-series month counts before and after warm-up, and split sizes and dates."""
        return split_audit(self.totals, self.keys, self.test_months)

    def _half(self, split: str) -> DataFrame:
        features = features_and_target(self.table(), self.keys)
        return features.filter(col("split") == split).drop("split")


def build_features(
    spark: SparkSession,
    orders: TableLike,
    keys: Keys = (),
    test_months: int = TEST_MONTHS,
) -> FeatureSet:
    """Build features for every series in the order table and report the train/test split."""
    totals = materialise(load_monthly_totals(spark, orders, keys), "monthly-totals")
    report = report_split(split_audit(totals, keys, test_months))
    return FeatureSet(totals, keys, test_months, report)


def load_monthly_totals(
    spark: SparkSession,
    orders: TableLike,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Aggregate an order table by month; raise if it is missing or lacks a required column.

    To avoid a full scan of the order lines, pass a pre-aggregated monthly table instead, such as
    the one maintained by `tillcast.jobs.maintenance.refresh_from_changes`. Such a table cannot
    supply the measures of a ``spec``. Measures default to 0 in months without values.
    """
    if spec.step != "month":
        raise ValueError(
            "This job works on months; daily models are for train_on_series"
        )
    df = as_table(orders).read(spark)
    if (
        "order_date" not in df.columns
        and {"ds", "y"} <= set(df.columns)
        and not spec.measures
    ):
        return roll_up(require_columns(df, keys), keys)
    measures = {name: zeroifnull(F.expr(expr)) for name, expr in spec.measures.items()}
    return monthly_totals(
        require_columns(df, [*keys, "order_date", "sales"]), keys, **measures
    )


def load_series(
    spark: SparkSession,
    orders: TableLike,
    keys: Keys = (),
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Load gap-filled monthly series from an order table, with the measures the model requires."""
    return fill_gaps(
        load_monthly_totals(spark, orders, keys, spec), keys, ("y", *spec.measures)
    )
