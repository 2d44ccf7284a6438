"""Query registry: the public functions of the ``queries`` modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marksheet.plans.audits import queries as audits
from marksheet.plans.build import queries as build
from marksheet.plans.exchange import queries as exchange
from marksheet.plans.ingest import queries as ingest
from marksheet.plans.models import queries as models
from marksheet.plans.reports import queries as reports
from marksheet.plans.updates import queries as updates
from marksheet.plans.validation import queries as validation
from marksheet.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingest,
        build,
        exchange,
        validation,
        audits,
        updates,
        streaming,
        reports,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
