"""Predefined table contracts."""

from layerwise.presets.cardiology import EXAMINATIONS
from layerwise.presets.orders import ORDERS

__all__ = ["EXAMINATIONS", "ORDERS"]
