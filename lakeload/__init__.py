"""Load operational tables into an encrypted, date-partitioned data lake and maintain it."""

from lakeload.jobs.manifest_load import ManifestLoad
from lakeload.jobs.table_load import TableLoad
from lakeload.jobs.writer import LoadOptions, Outcome
from lakeload.operators.versions import Versioning, latest_state
from lakeload.plans.manifests import TableSpec
from lakeload.plans.schedule import Schedule
from lakeload.plans.table_plan import PlanError, plan_table
from lakeload.session import build_session
from lakeload.sources.folder import TableFolder
from lakeload.sources.manifest_files import read_manifests
from lakeload.sources.sheets import read_sheets
from lakeload.storage.lake import Lake

__version__ = "0.1.0"

__all__ = [
    "Lake",
    "LoadOptions",
    "ManifestLoad",
    "Outcome",
    "PlanError",
    "Schedule",
    "TableFolder",
    "TableLoad",
    "TableSpec",
    "Versioning",
    "build_session",
    "latest_state",
    "plan_table",
    "read_manifests",
    "read_sheets",
]
