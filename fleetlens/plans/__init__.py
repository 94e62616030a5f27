"""Named jobs over a folder of raw feeds; see ``fleetlens.plans.jobs``."""

from fleetlens.plans import jobs

JOB_NAMES = tuple(
    name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__ and name != "publish"
)

__all__ = ["JOB_NAMES", "jobs"]
