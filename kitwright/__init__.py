"""Spark jobs that reconcile serial-numbered kits with their bills of materials."""

from kitwright.config import Config
from kitwright.session import build_session
from kitwright.warehouse import Warehouse

__all__ = ["Config", "Warehouse", "build_session"]
