"""Spark jobs that turn raw product catalogues into balanced train/test text
datasets for price-prediction language models."""

from .config import DEFAULT_CONFIG, CurationConfig

__version__ = "0.1.0"

__all__ = ["CurationConfig", "DEFAULT_CONFIG"]
