"""Social-graph analytics on Apache Spark: shared friends, friend age statistics and related jobs."""

from kithgraph.operators.network import Network
from kithgraph.operators.profiles import current_profiles
from kithgraph.session import build_session
from kithgraph.sources.tables import Tables

__all__ = ["Network", "Tables", "build_session", "current_profiles"]
