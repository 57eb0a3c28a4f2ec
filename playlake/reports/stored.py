"""Registry of reports that run against a stored star schema, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playlake.operators.joins import lookup_join
from playlake.plans import audit
from playlake.quality.integrity import check_star_integrity
from playlake.reports import audience, charts, repertoire
from playlake.star import declared
from playlake.star.tables import Star


def _read_songs_with_artist_names(star: Star) -> DataFrame:
    artist_names = declared.artists(star.artists.read()).selectExpr(
        "artist_id", "name AS artist_name"
    )
    return lookup_join(star.songs.read(), artist_names, ["artist_id"])


REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "row-counts": audit.partition_counts,
    "file-layout": audit.file_layout,
    "integrity": lambda star: check_star_integrity(
        **{name: table.read() for name, table in star.by_name().items()}
    ),
    "top-songs": lambda star: charts.top_songs(
        star.songplays.read(), _read_songs_with_artist_names(star)
    ),
    "weekly-chart": lambda star: charts.weekly_chart(star.songplays.read()),
    "local-artists": lambda star: charts.top_artists_by_location(star.songplays.read()),
    "weekday-hours": lambda star: audience.weekday_hours(star.songplays.read()),
    "cube": lambda star: audience.plays_cube(
        star.songplays.read(), declared.users(star.user_state.read())
    ),
    "platforms": lambda star: audience.platform_share(star.songplays.read()),
    "listeners": lambda star: audience.listener_summary(star.songplays.read()),
    "artist-statement": lambda star: repertoire.artist_statement(
        star.songplays.read(), star.songs.read()
    ),
    "decades": lambda star: repertoire.catalog_usage_by_decade(
        star.songplays.read(), star.songs.read()
    ),
    "origins": lambda star: repertoire.origin_grid(
        star.songplays.read(), star.artists.read()
    ),
}
