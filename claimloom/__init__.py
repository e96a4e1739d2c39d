"""Health-insurance claims analytics on Spark.

Transforms eligibility, medical claims and pharmacy claims into service categories, inpatient
encounters, per-member spend, clinical groupings, risk scores, readmissions and data-quality
reports.
"""

from claimloom.plans.build import Warehouse, select_marts
from claimloom.plans.run import Run
from claimloom.settings import Settings
from claimloom.sources.inputs import CatalogInputs, ParquetInputs
from claimloom.sources.store import TableStore

__all__ = [
    "CatalogInputs",
    "ParquetInputs",
    "Run",
    "Settings",
    "TableStore",
    "Warehouse",
    "select_marts",
]
