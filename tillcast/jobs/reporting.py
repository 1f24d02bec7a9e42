"""Summary metrics that jobs return and log. They are computed regardless of the log level."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillcast.functions.aggregates import error_metrics

log = logging.getLogger(__name__)


class TrainTestSplitReport(NamedTuple):
    """The train/test split across all series. Dates are ISO strings, or None for an empty split."""

    n_series: int
    n_months: int
    n_after_warmup: int
    n_train: int
    train_start: str | None
    train_end: str | None
    n_test: int
    test_start: str | None
    test_end: str | None


class FitReport(NamedTuple):
    """Fit outcome counts. A fit that hit the iteration limit is used, but counts as unconverged."""

    n_fitted: int
    n_not_converged: int
    n_failed: int
    n_too_short: int


class ErrorMetricsReport(NamedTuple):
    """Error metrics over all test months that have a prediction; None if there are none."""

    n_months: int
    mae: float | None
    mse: float | None
    rmse: float | None


def report_split(audit: DataFrame) -> TrainTestSplitReport:
    """Summarise the output of `tillcast.operators.features.split_audit`."""
    agg_exprs = [
        "count(*)",
        "zeroifnull(sum(n_months))",
        "zeroifnull(sum(n_train + n_test))",
    ]
    for split in ("train", "test"):
        agg_exprs += [
            f"zeroifnull(sum(n_{split}))",
            f"min({split}_start)",
            f"max({split}_end)",
        ]
    report = TrainTestSplitReport(*audit.selectExpr(*agg_exprs).first())
    log.info(
        "%d series with %d months, %d after warm-up:"
        " %d for training (%s to %s), %d for testing (%s to %s)",
        *report,
    )
    return report


def report_fits(models: DataFrame) -> FitReport:
    """Count the fit outcomes in a stored model table."""
    conditions = [
        "status = 'ok'",
        "NOT converged",
        "status = 'failed'",
        "status = 'too_short'",
    ]
    report = FitReport(
        *models.selectExpr(*(f"count_if({cond})" for cond in conditions)).first()
    )
    level = (
        logging.WARNING if report.n_failed or report.n_not_converged else logging.INFO
    )
    log.log(
        level,
        "Fitted %d models; %d did not converge, %d failed, %d were too short",
        *report,
    )
    return report


def report_errors(predictions: DataFrame) -> ErrorMetricsReport:
    """Compute error metrics from the actual ``y`` and predicted ``yhat`` of the test months."""
    report = ErrorMetricsReport(
        *predictions.agg(count("yhat"), *error_metrics()).first()
    )
    log.info("Over %d test months: MAE %s, MSE %s, RMSE %s", *report)
    return report
