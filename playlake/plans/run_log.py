"""Duration and item count metrics for each feed and stage of a load."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from playlake.schemas import FEEDS, Feed

logger = logging.getLogger(__name__)

STAGES = ("list", "read", "transform", "write")


@dataclass
class Stage:
    """Metrics for one stage: wall-clock seconds and the number of files listed or records read."""

    seconds: float = 0.0
    items: int | None = None


class RunLog:
    """Stage metrics for one run. Most transformations run lazily, so their time counts toward the write stage."""

    def __init__(self) -> None:
        self.stages = {
            (feed.folder, name): Stage() for feed in FEEDS for name in STAGES
        }

    @contextmanager
    def timing(self, feed: Feed, stage_name: str) -> Iterator[Stage]:
        """Add the block's elapsed time to a stage. Yield the stage so the block can set its `items`."""
        stage = self.stages[feed.folder, stage_name]
        start_time = time.monotonic()
        yield stage
        stage.seconds += time.monotonic() - start_time
        logger.info("%s, %s: %.1f s", feed.folder, stage_name, stage.seconds)
