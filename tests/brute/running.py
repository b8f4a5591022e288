"""Reference train running profile, computed with a forward acceleration pass and a backward braking pass."""

from itertools import pairwise
from math import sqrt

from tests.brute.base import Base, group_by


def run(points):
    """Return ``(idx, limit, speed, time, traction, braking)`` for each ``(z, maxspeed, station)`` point."""
    limits = [
        0 if stop is not None else min(limit, 160) if (limit or 0) > 0 else 40
        for _, limit, stop in points
    ]
    limits[0] = limits[-1] = 0
    rises = [
        0,
        *(
            0 if None in (a[0], b[0]) else min(max(b[0] - a[0], -0.4), 0.4)
            for a, b in pairwise(points)
        ),
    ]
    speeds = [limit / 3.6 for limit in limits]
    for i in range(1, len(points)):
        speeds[i] = min(
            speeds[i], sqrt(speeds[i - 1] ** 2 + 2 * (0.6 * 10 - 9.81 * rises[i]))
        )
    for i in reversed(range(1, len(points))):
        speeds[i - 1] = min(
            speeds[i - 1], sqrt(speeds[i] ** 2 + 2 * (0.7 * 10 + 9.81 * rises[i]))
        )

    rows = [(0, 0, 0.0, 0.0, 0.0, 0.0)]
    time = 0
    traction = 0
    braking = 0
    for i, (prev_speed, speed) in enumerate(pairwise(speeds), 1):
        acceleration = 0.6 - 0.981 * rises[i]
        deceleration = 0.7 + 0.981 * rises[i]
        time += 20 / (
            prev_speed + speed
            or sqrt(20 * acceleration * deceleration / (acceleration + deceleration))
        )
        work = (
            ((speed**2 - prev_speed**2) / 2 + 9.81 * rises[i] + 0.03 * 10) * 1000 / 3600
        )
        traction = traction + max(work, 0)
        braking = braking - min(work, 0)
        rows.append((i, limits[i], 3.6 * speed, time, traction, braking))
    return rows


class Running(Base):
    def route_running_profile(self):
        routes = group_by(sorted(self.route_profile_export()), lambda row: row[0])
        return [
            (key, *row)
            for key, rows in routes.items()
            for row in run([(row[4], row[6], row[8]) for row in rows])
        ]
