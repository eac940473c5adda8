"""Credit-risk scoring and loan selection on Apache Spark."""

from creditloom.policy import Policy
from creditloom.session import build_session
from creditloom.sources.warehouse import Warehouse

__all__ = ["Policy", "Warehouse", "build_session"]
