"""Entry point discovery for the command-line interface."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_MODULES = (
    "plans.build",
    "plans.audit",
    "plans.output_checks",
    "plans.publishing",
    "plans.site_references",
    "feeds.jobs",
    "marts.service_categories.jobs",
    "marts.encounters.jobs",
    "marts.core.jobs",
    "marts.final_action.jobs",
    "marts.care.jobs",
    "marts.member_months.jobs",
    "marts.pmpm.jobs",
    "marts.ccsr.jobs",
    "marts.chronic.jobs",
    "marts.risk.jobs",
    "marts.readmissions.jobs",
    "marts.profiling.jobs",
    "marts.date_profiling.jobs",
    "incremental.jobs",
    "streaming.jobs",
    "analytics.jobs",
    "models.jobs",
)


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are `spark` and `input_dir`, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(importlib.import_module(f"claimloom.{module}")).items()
        if not name.startswith("_")
        and inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    }
