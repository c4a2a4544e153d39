"""Physical-plan helpers: shared work folders, prefix scans."""

from agroflux.plans.scan import exclusive_running_max
from agroflux.plans.workspace import new_run_dir, work_root

__all__ = ["exclusive_running_max", "new_run_dir", "work_root"]
