"""The ledger of recovery messages: what was sent, by which run, each cart once.

Every run, from the daily job or from the stream, writes its messages to a folder of its own,
partitioned by channel, where the mail and push senders pick them up. The run takes effect
when its marker appears among the numbered commits: from then on its messages are both in the
outbox and in the ledger, before that in neither.

Numbers are taken once. A run that finds its number taken looks at what the other run sent,
leaves those carts out and tries the next number, so two runs at the same time never message
a cart twice. A run id that has committed sends nothing again.

`history` is a table of earlier sends that the ledger takes over without writing to it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartlane.schemas import RECOVERY_LEDGER, conform
from cartlane.sources.files import create_once, names_in, read_text
from cartlane.sources.tables import Target
from cartlane.sources.workspace import Workspace

# Folder of the ledger that queries read and add to; without it each query gets its own.
LEDGER_SETTING = "cartlane.ledger"

CART = ["session_id", "user_id"]
CHANNELS = ("email", "push")


@dataclass(frozen=True)
class Commit:
    """One marker: the run, the folder of its messages, and whether that replaces all before it."""

    number: int
    run_id: str
    folder: str
    merged: bool = False


@dataclass(frozen=True)
class Ledger:
    root: str
    history: Target | None = None
    format: str = "parquet"

    @classmethod
    def of_session(cls, spark: SparkSession, history: Target | None = None) -> Ledger:
        """The ledger that the session's settings name, or a fresh one in its workspace."""
        root = spark.conf.get(LEDGER_SETTING, None) or Workspace.fresh(spark, "ledger").path("ledger")
        return cls(root.rstrip("/"), history)

    def commits(self, spark: SparkSession) -> list[Commit]:
        """Every run that took effect, in order, from the last merge on."""
        names = [n for n in names_in(spark, f"{self.root}/commits") if n.endswith(".json")]
        found: list[Commit] = []
        for name in reversed(names):
            found.append(Commit(int(name[:-5]), **json.loads(read_text(spark, f"{self.root}/commits/{name}"))))
            if found[-1].merged:
                break
        return found[::-1]

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], RECOVERY_LEDGER)
        base = f"{self.root}/outbox"
        found = spark.read.format(self.format).schema(RECOVERY_LEDGER).option("basePath", base).load(
            [f"{base}/{folder}" for folder in folders])
        return conform(found, RECOVERY_LEDGER)

    def sent(self, spark: SparkSession, commits: list[Commit] | None = None) -> DataFrame:
        """Messages of the runs that took effect here, without the history."""
        commits = self.commits(spark) if commits is None else commits
        return self._rows(spark, [c.folder for c in commits if c.folder])

    def read(self, spark: SparkSession, commits: list[Commit] | None = None) -> DataFrame:
        """Every message ever sent: the history and all runs that took effect."""
        rows = self.sent(spark, commits)
        if self.history is None:
            return rows
        return conform(self.history.read(spark), RECOVERY_LEDGER).unionByName(rows)

    def _write(self, rows: DataFrame) -> tuple[str, dict[str, int]]:
        """Store messages in a new folder, not yet in effect; returns it with its counts."""
        tally = Observation()
        counted = rows.observe(
            tally, F.count(F.lit(1)).alias("total"),
            *[F.count_if(F.col("channel") == c).alias(c) for c in CHANNELS],
            *[F.count_if(F.col("tier") == t).alias(t) for t in ("discount", "standard", "urgency", "help", "follow_up")])
        folder = f"part={uuid.uuid4().hex}"
        counted.write.format(self.format).partitionBy("channel").save(f"{self.root}/outbox/{folder}")
        return folder, {name: int(n or 0) for name, n in tally.get.items()}

    def _commit(self, spark: SparkSession, commits: list[Commit], run_id: str, folder: str, merged: bool = False) -> bool:
        number = commits[-1].number + 1 if commits else 0
        return create_once(spark, f"{self.root}/commits/{number:012d}.json",
                           json.dumps({"run_id": run_id, "folder": folder, "merged": merged}))

    def send(self, spark: SparkSession, rows: DataFrame, run_id: str,
             again: bool = False) -> tuple[DataFrame, dict[str, int]]:
        """Send the messages in `rows` to carts that have none yet; returns those sent and their counts.

        With `again`, a cart may get further messages, but each tier once.
        """
        key = [*CART, "tier"] if again else CART
        while True:
            commits = self.commits(spark)
            ledger = self.read(spark, commits)
            done = self.sent(spark, commits).where(F.col("run_id") == run_id).limit(1).count() > 0
            if done or any(c.run_id == run_id for c in commits):
                rows = rows.limit(0)
            unsent = conform(rows, RECOVERY_LEDGER).join(ledger.select(*key), key, "left_anti")
            folder, counts = self._write(conform(unsent, RECOVERY_LEDGER))
            written = self._rows(spark, [folder])
            if not counts["total"] or self._commit(spark, commits, run_id, folder):
                return written, counts
            # Another run took this number: go on from what was written, with its carts left out.
            rows = written

    def merge(self, spark: SparkSession) -> None:
        """Gather the messages of all runs in one folder, so that readers open few files.

        Streams leave a folder per batch that sent something. The old folders stay for readers
        that have already listed them.
        """
        while True:
            commits = self.commits(spark)
            if len(commits) < 2:
                return
            folder, _ = self._write(self.sent(spark, commits))
            if self._commit(spark, commits, "", folder, merged=True):
                return
