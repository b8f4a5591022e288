"""Railway geodata analytics on PySpark: routes, mapped track, stations and terrain."""

from trackbed.database import Database
from trackbed.sources.tables import InputTables

__all__ = ["Database", "InputTables"]
