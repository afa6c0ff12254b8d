"""Streaming jobs that serve forecast requests and track whether the feeds responded in time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.config import DEFAULT_RULES, Rules
from hazecast.models.network import Forecaster
from hazecast.operators.requests import address_index
from hazecast.plans.serve import FORECAST_COLUMNS, Feeds, answer
from hazecast.sources.files import Folder
from hazecast.sources.tables import Tables
from hazecast.streaming.job import StreamJob

# Timeout for a feed response.
RESPONSE_LIMIT_SECONDS = 300

# There are far fewer requests than readings, so request partitions span more days.
_REQUEST_PARTITION_DAYS = 28


class ForecastRequests(StreamJob):
    """Serves each forecast request exactly once, reusing a preloaded model.

    The output table tracks which requests have been processed. Duplicate requests share a
    timestamp, so deduplication scans only the partitions covering the batch's request times.
    """

    inputs = ("forecast_requests",)
    schema = """
        request_id bigint, horizon int, status string, time timestamp_ntz, pm25 double,
        aqi int, label string, requested_at timestamp_ntz"""
    default_part_days = _REQUEST_PARTITION_DAYS

    def __init__(
        self,
        folder: Folder,
        tables: Tables,
        model: Forecaster,
        rules: Rules = DEFAULT_RULES,
        part_days: int | None = None,
    ) -> None:
        super().__init__(folder, rules, part_days)
        self._tables = tables
        self._addresses = address_index(tables.checked("gazetteer"))
        self._model = model

    def part(self) -> Column:
        return self._period(F.col("requested_at"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.extend(batch.distinct(), self._answer_new)

    def result(self) -> DataFrame:
        return self.table.read().select(*FORECAST_COLUMNS)

    def _answer_new(self, answered_df: DataFrame, requests_df: DataFrame) -> DataFrame:
        pending_df = requests_df.join(
            answered_df.filter("horizon <= 1"), "request_id", "left_anti"
        )
        # Refresh the file listings to pick up responses that have landed since the job started.
        responses = self._tables["history_responses"], self._tables["weather_responses"]
        feeds = Feeds(self._addresses, *responses, self.rules)
        enriched_df = feeds.restricted_to(requests_df).look_up(pending_df)
        return answer(enriched_df, self._model, "requested_at", rules=self.rules)


class ResponseMatching(StreamJob):
    """Tracks each feed's first successful response to each request within the timeout.

    A stream-stream join would need a watermark, which would drop late requests and delay the
    most recent ones. Instead, a response that arrives before its request is buffered in the table
    with a null ``requested_at``, in each partition that could hold a request within the timeout.
    Batches only append rows. Matching happens on read and during partition compaction.
    """

    inputs = ("forecast_requests", "history_responses", "weather_responses")
    schema = """
        period bigint, request_id bigint, requested_at timestamp_ntz,
        history_at timestamp_ntz, weather_at timestamp_ntz"""
    default_part_days = _REQUEST_PARTITION_DAYS

    _KEY = ("period", "request_id")
    _ANSWERS = ("history_at", "weather_at")

    def part(self) -> Column:
        return F.col("period")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        requests_df, *feeds = streams
        events_df = requests_df.select(
            self._period(F.col("requested_at")).alias("period"),
            "request_id",
            "requested_at",
        )
        landed_at = F.col("landed_at")
        periods = F.sequence(
            self._period(landed_at - _response_limit_interval()),
            self._period(landed_at),
        )
        for col_name, feed_df in zip(self._ANSWERS, feeds, strict=True):
            responses_df = feed_df.filter("http_status = 200").select(
                F.explode(periods).alias("period"),
                "request_id",
                landed_at.alias(col_name),
            )
            events_df = events_df.unionByName(responses_df, allowMissingColumns=True)
        return events_df

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch.distinct(), self._match)

    def result(self) -> DataFrame:
        is_answered = F.col("history_at").isNotNull() & F.col("weather_at").isNotNull()
        requests_df = self._match(self.table.read()).filter("requested_at IS NOT NULL")
        return requests_df.select(
            "request_id", *self._ANSWERS, is_answered.alias("answered")
        )

    def _match(self, events_df: DataFrame) -> DataFrame:
        """Aggregate responses into one row per known request, preserving unmatched responses."""
        requested_at = F.col("requested_at")
        is_unmatched = requested_at.isNull()
        requests_df = (
            events_df.filter(~is_unmatched).select(*self._KEY, requested_at).distinct()
        )

        def earliest_within_timeout(col_name: str) -> Column:
            within_timeout = F.col(col_name).between(
                requested_at, requested_at + _response_limit_interval()
            )
            return F.min(F.when(is_unmatched | within_timeout, F.col(col_name))).alias(
                col_name
            )

        return (
            events_df.drop("requested_at")
            .join(requests_df, list(self._KEY), "left")
            .groupBy(
                *self._KEY,
                requested_at,
                F.when(is_unmatched, F.coalesce(*self._ANSWERS)).alias("_since")
            )
            .agg(*map(earliest_within_timeout, self._ANSWERS))
            .drop("_since")
        )


def _response_limit_interval() -> Column:
    return F.lit(RESPONSE_LIMIT_SECONDS).cast("interval second")
