"""The declared schema of every raw table, in stored column order. Column order also breaks version ties."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
DAY = DateType()
TIME = TimestampNTZType()

PRICES = "bronze_daily_prices"
NEWS = "bronze_market_news"
PROFILES = "bronze_company_profiles"
QUOTES = "bronze_realtime_quotes"
EVENTS = "bronze_corporate_events"
STATEMENTS = "bronze_financial_statements"
RATIOS_TABLE = "bronze_financial_ratios"
INDEX_PRICES_TABLE = "bronze_index_prices"
SCORES_TABLE = "bronze_news_sentiment"
LABELS_TABLE = "labelled_articles"
REPLIES_TABLE = "feed_replies"
EMBEDDINGS_TABLE = "embeddings"

# An export stores all financial statements in one table; the warehouse has one table per feed.
STATEMENT_TABLES = {
    "balance_sheet": "bronze_balance_sheets",
    "income_statement": "bronze_income_statements",
    "cash_flow": "bronze_cash_flows",
}

QUARTER_COLUMNS = ("q2025_1", "q2025_2", "q2025_3", "q2025_4", "q2026_1")


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_BAR_FIELDS = {
    "time": TIME,
    "open": REAL,
    "high": REAL,
    "low": REAL,
    "close": REAL,
    "volume": WHOLE,
}
_STATEMENT_LINE_FIELDS = {
    "item_id": TEXT,
    "item_name": TEXT,
    **dict.fromkeys(QUARTER_COLUMNS, WHOLE),
}

SCHEMAS = {
    PRICES: _build_schema(ticker=TEXT, **_BAR_FIELDS, ingested_at=TIME),
    INDEX_PRICES_TABLE: _build_schema(**_BAR_FIELDS, ingested_at=TIME),
    NEWS: _build_schema(
        article_id=WHOLE,
        ticker=TEXT,
        title=TEXT,
        head=TEXT,
        publish_time=TEXT,
        url=TEXT,
        ingested_at=TIME,
    ),
    PROFILES: _build_schema(
        ticker=TEXT,
        symbol=TEXT,
        company_type=TEXT,
        exchange=TEXT,
        ceo_name=TEXT,
        charter_capital=WHOLE,
        listing_date=TEXT,
        business_model=TEXT,
        founded_date=TEXT,
        number_of_employees=WHOLE,
        par_value=WHOLE,
        listing_price=WHOLE,
        listed_volume=WHOLE,
        ceo_position=TEXT,
        inspector_name=TEXT,
        inspector_position=TEXT,
        establishment_license=TEXT,
        business_code=TEXT,
        tax_id=TEXT,
        auditor=TEXT,
        address=TEXT,
        phone=TEXT,
        fax=TEXT,
        email=TEXT,
        website=TEXT,
        branches=TEXT,
        history=TEXT,
        free_float_percentage=WHOLE,
        free_float=WHOLE,
        outstanding_shares=WHOLE,
        as_of_date=TEXT,
        ingested_at=TIME,
    ),
    QUOTES: _build_schema(
        ticker=TEXT,
        time=TIME,
        price=REAL,
        bid_price=REAL,
        ask_price=REAL,
        total_volume=WHOLE,
        foreign_buy_volume=WHOLE,
        ingested_at=TIME,
    ),
    EVENTS: _build_schema(
        ticker=TEXT,
        time=TIME,
        event_type=TEXT,
        event_title=TEXT,
        start_date=DAY,
        end_date=DAY,
        cash_per_share=WHOLE,
        venue_lat=REAL,
        venue_lon=REAL,
        ingested_at=TIME,
    ),
    STATEMENTS: _build_schema(
        ticker=TEXT, feed=TEXT, **_STATEMENT_LINE_FIELDS, ingested_at=TIME
    ),
    **dict.fromkeys(
        STATEMENT_TABLES.values(),
        _build_schema(ticker=TEXT, **_STATEMENT_LINE_FIELDS, ingested_at=TIME),
    ),
    RATIOS_TABLE: _build_schema(
        ticker=TEXT,
        item_id=TEXT,
        item_name=TEXT,
        unit=TEXT,
        **dict.fromkeys(QUARTER_COLUMNS, REAL),
        ingested_at=TIME,
    ),
    SCORES_TABLE: _build_schema(
        article_id=WHOLE, sentiment_label=TEXT, sentiment_score=TEXT, calculated_at=TIME
    ),
    LABELS_TABLE: _build_schema(
        article_id=WHOLE,
        ticker=TEXT,
        title=TEXT,
        summary=TEXT,
        volatility_level=TEXT,
        label=TEXT,
    ),
    REPLIES_TABLE: _build_schema(
        reply_id=WHOLE,
        run_at=TIME,
        feed=TEXT,
        symbol=TEXT,
        status=IntegerType(),
        body=TEXT,
    ),
    EMBEDDINGS_TABLE: _build_schema(
        vec_id=WHOLE, embedding=ArrayType(FloatType()), label=IntegerType()
    ),
}
