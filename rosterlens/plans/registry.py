"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterlens.plans import (
    catalogue,
    exports,
    findings,
    ingestion,
    pick_lists,
    predictions,
    preparation,
    quality,
    requests,
    rule_reports,
    scheduling,
    scopes,
    service,
    staff,
    streams,
    workbooks,
)

_MODULES = (
    rule_reports,
    findings,
    exports,
    requests,
    scopes,
    pick_lists,
    service,
    ingestion,
    workbooks,
    preparation,
    staff,
    catalogue,
    quality,
    scheduling,
    predictions,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
