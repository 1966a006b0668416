"""The provider's ten feeds and their target tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickerloom.operators.dedupe import keep_latest
from tickerloom.sources import schemas
from tickerloom.sources.keyed import KeyedTable


@dataclass(frozen=True)
class Feed:
    """A provider endpoint. ``bars`` marks the feeds whose requests are limited to a lookback window."""

    name: str
    table: str
    keys: tuple[str, ...]
    bars: bool = False

    @property
    def schema(self) -> StructType:
        """The declared schema of the feed's table."""
        return schemas.SCHEMAS[self.table]

    @property
    def per_symbol(self) -> bool:
        """Whether the feed is fetched per symbol rather than once for the whole market."""
        return "ticker" in self.schema.names

    def stored_in(self, folder: str) -> KeyedTable:
        """Return the feed's warehouse table. Time series are sorted by date, as loads update all tickers' recent days."""
        date_expr = "CAST(time AS date)" if "time" in self.keys else None
        return KeyedTable(
            f"{folder}/{self.table}",
            self.keys,
            tuple(self.schema.names),
            sort_key=date_expr,
        )

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest record for each key, as the feed's table would hold after upserting ``df``."""
        return keep_latest(df, self.keys)


FEEDS = {
    feed.name: feed
    for feed in (
        Feed("prices", schemas.PRICES, ("ticker", "time"), bars=True),
        Feed("quotes", schemas.QUOTES, ("ticker", "time")),
        Feed("profiles", schemas.PROFILES, ("ticker",)),
        Feed("news", schemas.NEWS, ("article_id",)),
        Feed("events", schemas.EVENTS, ("ticker", "time")),
        *[
            Feed(name, table, ("ticker", "item_id"))
            for name, table in schemas.STATEMENT_TABLES.items()
        ],
        Feed("ratios", schemas.RATIOS_TABLE, ("ticker", "item_id")),
        Feed("index", schemas.INDEX_PRICES_TABLE, ("time",), bars=True),
    )
}
SYMBOL_FEEDS = [name for name, feed in FEEDS.items() if feed.per_symbol]
MARKET_FEEDS = [name for name, feed in FEEDS.items() if not feed.per_symbol]
