"""Brute-force reference implementations of every query, in plain Python and independent of the library."""

from tests.brute.files import Files
from tests.brute.network import Network
from tests.brute.osm import Osm
from tests.brute.routes import Routes
from tests.brute.running import Running
from tests.brute.stations import Stations
from tests.brute.surfaces import Surfaces
from tests.brute.surveys import Surveys
from tests.brute.terrain import Terrain


class BruteForce(
    Routes, Stations, Terrain, Osm, Surveys, Files, Network, Surfaces, Running
):
    """Test oracle: each query has a method of the same name that returns the expected rows as tuples."""
