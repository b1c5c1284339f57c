"""Spark jobs that turn hospital records into readable visit documents, plus related jobs."""

from chartspark.codes import Codes
from chartspark.session import start_session
from chartspark.sources.hospital import Hospital
from chartspark.wording import Wording

__all__ = ["Codes", "Hospital", "Wording", "start_session"]
