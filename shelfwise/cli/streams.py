"""CLI commands for the streaming jobs. Each returns the streaming queries it started."""

from __future__ import annotations

from shelfwise import schemas
from shelfwise.cli import options as opt
from shelfwise.cli.options import command, settings_option, value
from shelfwise.plans import workflows
from shelfwise.settings import (
    RATING_MARKER,
    ListSettings,
    ModelSettings,
    ScoringSettings,
)
from shelfwise.streaming import histories, ingest, statistics
from shelfwise.streaming.live import (
    ExportingLiveRecsStream,
    LiveRecsStream,
    ScoringInputs,
)
from shelfwise.streaming.lookups import LookupReportStream
from shelfwise.streaming.loop import LiveLoop
from shelfwise.streaming.relay import LogRelay, RelayHealthStream

_LOGS = opt.source_topic(schemas.APP_LOGS)
_MESSAGES = opt.source_topic(schemas.RATING_MESSAGES)
_TARGET = opt.topic("--target", schemas.RATING_MESSAGES)
_RELAY_TOPIC = opt.topic("--messages", schemas.RATING_MESSAGES, default=None)
_MARKER = value(
    "--marker", "the text that precedes a rating in a log line", default=RATING_MARKER
)
_CURRENT_RATINGS = opt.reloadable_table("--ratings", schemas.RATINGS)
_CURRENT_RECENT_LISTS = opt.reloadable_table("--recent-lists", schemas.RECENT_LISTS)
_SCORING_INPUTS = opt.combine_options(
    ScoringInputs,
    opt.SIMILARITY_LISTS,
    _CURRENT_RATINGS,
    _CURRENT_RECENT_LISTS,
    value(
        "--snapshot",
        "a name for these similarities, stored with each list",
        default=None,
    ),
)
_SCORING = settings_option(ScoringSettings)


@command(opt.SPARK, opt.OUTPUT, _LOGS, opt.TRIGGER_SETTINGS, _TARGET, _MARKER)
def relay(spark, output, logs, pace, target, marker):
    """Extract ratings from the application log and publish them to the rating topic."""
    return [LogRelay(spark, output, target, marker).start(logs, pace)]


@command(opt.SPARK, opt.OUTPUT, _LOGS, opt.TRIGGER_SETTINGS, _MARKER)
def relay_health(spark, output, logs, pace, marker):
    """Track hourly counts of log lines read and ratings forwarded or dropped."""
    return [RelayHealthStream(spark, output, marker).start(logs, pace)]


@command(
    opt.SPARK,
    opt.OUTPUT,
    opt.source_topic(schemas.RATING_MESSAGES, start="latest"),
    opt.TRIGGER_SETTINGS,
    opt.LIVE_LISTS,
    _SCORING_INPUTS,
    _SCORING,
    opt.external_table(opt.combine_options(lambda: schemas.LIST_CHANGES), default=None),
)
def online(spark, output, messages, pace, lists, inputs, settings, target):
    """Replace a user's real-time recommendations on each rating; with --format, also export the changes."""
    if target is None:
        job = LiveRecsStream(spark, output, lists, inputs, settings)
    else:
        job = ExportingLiveRecsStream(spark, output, lists, inputs, target, settings)
    return [job.start(messages, pace)]


@command(
    opt.SPARK,
    opt.OUTPUT,
    _MESSAGES,
    opt.TRIGGER_SETTINGS,
    opt.LIVE_LISTS,
    opt.SIMILARITY_LISTS,
    opt.table("--initial-ratings", schemas.RATINGS),
    opt.table("--initial-lists", schemas.RECENT_LISTS),
    _SCORING,
)
def live_loop(
    spark, output, messages, pace, lists, similarities, ratings, recent_lists, settings
):
    """Store each rating, add it to the user's history, and refresh their real-time recommendations."""
    job = LiveLoop(spark, output, lists, similarities, settings)
    job.start_from(ratings, recent_lists)
    return [job.start(messages, pace)]


@command(
    opt.SPARK, opt.OUTPUT, _MESSAGES, opt.TRIGGER_SETTINGS, _SCORING_INPUTS, _SCORING
)
def report_lookups(spark, output, messages, pace, inputs, settings):
    """Record the online job's lookup results for each rating, and the reason for any empty list."""
    return [LookupReportStream(spark, output, inputs, settings).start(messages, pace)]


@command(
    opt.SPARK,
    opt.OUTPUT,
    _LOGS,
    opt.TRIGGER_SETTINGS,
    _RELAY_TOPIC,
    opt.LIVE_LISTS,
    _SCORING_INPUTS,
    _SCORING,
)
def logs_to_live_recs(spark, output, logs, pace, messages, lists, inputs, settings):
    """Run the log relay and the online job together."""
    return workflows.logs_to_live_recs(
        spark, logs, inputs, lists, output, messages, settings, pace
    )


@command(
    opt.RATING_FILE,
    _LOGS,
    _CURRENT_RECENT_LISTS,
    opt.OUTPUT,
    _RELAY_TOPIC,
    settings_option(ModelSettings),
    settings_option(ListSettings),
    _SCORING,
    opt.TRIGGER_SETTINGS,
    opt.RUN_ID,
)
def bring_up(*arguments):
    """Load ratings, train, compute similarities, then relay the log and serve real-time recommendations."""
    return workflows.files_and_logs_to_live_recs(*arguments).streams


@command(
    opt.SPARK,
    opt.OUTPUT,
    _MESSAGES,
    opt.TRIGGER_SETTINGS,
    opt.SIMILARITY_LISTS,
    _CURRENT_RATINGS,
    _SCORING,
)
def stateful_recs(spark, output, messages, pace, similarity_lists, ratings, settings):
    """Serve real-time recommendations from rating histories held in the job's own state."""
    job = histories.StatefulRecsStream(
        spark, output, similarity_lists, ratings, settings
    )
    return [job.start(messages, pace)]


@command(
    opt.SPARK,
    opt.OUTPUT,
    _MESSAGES,
    opt.TRIGGER_SETTINGS,
    opt.table("--initial-lists", schemas.RECENT_LISTS, default=None),
)
def recent_ratings(spark, output, messages, pace, initial):
    """Maintain each user's latest ratings."""
    job = histories.RecentRatingsStream(spark, output)
    if initial is not None:
        job.start_from(initial)
    return [job.start(messages, pace)]


@command(opt.SPARK, opt.OUTPUT, _MESSAGES, opt.TRIGGER_SETTINGS)
def ingest_ratings(spark, output, messages, pace):
    """Append each valid rating to a typed table exactly once, and quarantine invalid messages."""
    return [ingest.RatingIngestStream(spark, output).start(messages, pace)]


@command(opt.SPARK, opt.OUTPUT, _MESSAGES, opt.TRIGGER_SETTINGS)
def dedupe_ratings(spark, output, messages, pace):
    """Deduplicate ratings, appending only the first occurrence of each."""
    return [ingest.DeduplicationStream(spark, output).start(messages, pace)]


@command(opt.SPARK, opt.OUTPUT, _MESSAGES, opt.TRIGGER_SETTINGS)
def archive_messages(spark, output, messages, pace):
    """Append every consumed message to the archive unchanged."""
    return [ingest.MessageArchiveStream(spark, output).start(messages, pace)]


@command(opt.SPARK, opt.OUTPUT, _MESSAGES, opt.TRIGGER_SETTINGS, opt.TIME_ZONE)
def live_statistics(spark, output, messages, pace, zone):
    """Maintain running rating counts, monthly counts and mean scores."""
    return [statistics.StatisticsStream(spark, output, zone).start(messages, pace)]


@command(
    opt.SPARK,
    opt.OUTPUT,
    _MESSAGES,
    opt.TRIGGER_SETTINGS,
    value("--hours", "the length of a window", type=int, default=24),
)
def trending(spark, output, messages, pace, hours):
    """Maintain an hourly ranking of the most-rated products over a sliding window."""
    return [statistics.TrendingStream(spark, output, hours).start(messages, pace)]


@command(opt.SPARK, opt.OUTPUT, _MESSAGES, opt.TRIGGER_SETTINGS, opt.MODEL)
def model_error(spark, output, messages, pace, model):
    """Track a stored model's prediction error on incoming ratings."""
    return [statistics.ModelErrorStream(spark, output, model).start(messages, pace)]
