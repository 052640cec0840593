"""An e-commerce event data lake on Spark, with raw, silver and gold layers and reports."""

from cartlake.session import build_session
from cartlake.sources.lake import Lake

__all__ = ["Lake", "build_session"]
