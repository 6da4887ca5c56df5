"""CLI commands for the batch jobs."""

from __future__ import annotations

from shelfwise import schemas
from shelfwise.cli import options as opt
from shelfwise.cli.options import command, settings_option, value
from shelfwise.operators import parsing
from shelfwise.plans import (
    layouts,
    loading,
    offline,
    serving,
    training,
    tuning,
    workflows,
)
from shelfwise.plans import statistics as rankings
from shelfwise.plans.promotion import promote_if_better
from shelfwise.settings import (
    ListSettings,
    ModelSettings,
    ScoringSettings,
    TuningSettings,
)
from shelfwise.sources.published import open_table
from shelfwise.sources.versions import overwrite_table

_REG_PARAM = value(
    "--reg-param", "regularisation", type=float, default=ModelSettings.reg_param
)
_CUTOFF = value("--cutoff", "the first epoch second that is held out", type=int)
_TABLES = {
    item.name: item
    for item in vars(schemas).values()
    if isinstance(item, schemas.Table)
}


class InputRejectedError(Exception):
    """Raised when a job rejects its input without making any changes."""


@command(opt.PRODUCT_FILE, opt.RATING_FILE, opt.OUTPUT, opt.RUN_ID)
def load(product_lines, rating_lines, output, run_id):
    """Load the catalog file and the rating file, quarantining malformed lines."""
    return loading.load_files(product_lines, rating_lines, output, run_id)


@command(opt.PRODUCT_FILE, opt.RATING_FILE, opt.OUTPUT)
def strict_load(product_lines, rating_lines, output):
    """Load the catalog and rating files only if neither has a malformed line."""
    file_reports = loading.load_strictly(product_lines, rating_lines, output).collect()
    if not file_reports[0].published:
        raise InputRejectedError(
            f"the files have malformed lines: {[row.asDict() for row in file_reports]}"
        )


@command(
    opt.RATING_FILE,
    opt.OUTPUT,
    opt.table("--initial-ratings", schemas.RATINGS, default=None),
)
def merge_ratings(rating_lines, output, initial):
    """Merge a rating file into the stored table, inserting only new ratings."""
    loading.merge_rating_file(rating_lines, output, initial)


@command(opt.PRODUCT_FILE, opt.RATING_FILE, opt.MESSAGES, opt.OUTPUT)
def quarantine(product_lines, rating_lines, messages, output):
    """Publish every malformed line and message with its rejection reason."""
    return loading.quarantine_records(product_lines, rating_lines, messages, output)


@command(
    opt.RATINGS,
    opt.OUTPUT,
    opt.TIME_ZONE,
    value("--month", "rebuild only this month, such as 202401", type=int, default=None),
)
def store_by_month(ratings, output, zone, month):
    """Publish the ratings partitioned by month."""
    layouts.publish_partitioned_by_month(ratings, output, zone, month)


@command(opt.RATINGS, opt.OUTPUT)
def store_for_lookup(ratings, output):
    """Publish the ratings bucketed by user, so the online job can prune files in each micro-batch."""
    layouts.publish_bucketed_by_user(ratings, output)


@command(opt.RATINGS, opt.OUTPUT)
def fill_recent_cache(ratings, output):
    """Publish each user's newest ratings in the form of the recent-ratings cache."""
    return layouts.populate_recent_cache(ratings, output)


@command(opt.table("--recent-lists", schemas.RECENT_LISTS), opt.OUTPUT)
def import_cache_dump(recent_lists, output):
    """Publish a dump of the recent-ratings cache as typed history rows."""
    return layouts.import_cache_dump(recent_lists, output)


@command(opt.RATINGS, opt.OUTPUT, opt.TIME_ZONE, opt.RUN_ID)
def statistics(ratings, output, zone, run_id):
    """Rebuild the rankings by count, by monthly count and by mean score."""
    return rankings.rebuild_statistics(ratings, output, zone, run_id)


@command(
    opt.MESSAGES, opt.OUTPUT, value("--delivery", "a name that is applied at most once")
)
def refresh_statistics(messages, output, delivery):
    """Incrementally update the published rankings with a batch of rating messages."""
    return rankings.apply_rating_batch(
        parsing.parse_rating_events(messages), output, delivery
    )


@command(opt.RATING_FILE, opt.OUTPUT, opt.TIME_ZONE, opt.RUN_ID)
def files_to_statistics(rating_lines, output, zone, run_id):
    """Load the rating file, then rebuild the rankings from it."""
    return workflows.files_to_statistics(rating_lines, output, zone, run_id)


@command(
    opt.RATINGS,
    opt.OUTPUT,
    value(
        "--train-share",
        "share for training",
        type=float,
        default=TuningSettings.train_share,
    ),
    value("--seed", "seed of the split", type=int, default=TuningSettings.seed),
)
def split(ratings, output, train_share, seed):
    """Split the ratings deterministically into training and test sets."""
    return layouts.publish_train_test_split(ratings, output, train_share, seed)


@command(opt.RATINGS, opt.OUTPUT, settings_option(ModelSettings), opt.RUN_ID)
def train(ratings, output, settings, run_id):
    """Train the matrix factorization model and publish its factors."""
    return training.train_model(ratings, output, settings, run_id)


@command(
    opt.RATINGS,
    opt.PRODUCT_FACTORS,
    opt.OUTPUT,
    value(
        "--max-sweeps", "stop after this many", type=int, default=ModelSettings.sweeps
    ),
    value(
        "--min-gain",
        "stop once a sweep gains at most this share",
        type=float,
        default=None,
    ),
    _REG_PARAM,
    opt.RUN_ID,
)
def continue_training(
    ratings, product_factors, output, max_sweeps, min_gain, reg_param, run_id
):
    """Warm-start training from stored product factors and publish a new model version."""
    stopping_rule = training.StoppingRule(max_sweeps, min_gain)
    return training.continue_training(
        ratings, product_factors, output, stopping_rule, reg_param, run_id
    )


@command(opt.MESSAGES, opt.RATINGS, opt.MODEL, opt.OUTPUT, _REG_PARAM)
def fold_in_users(messages, ratings, model, output, reg_param):
    """Refit the factors of the users in the rating messages."""
    training.fold_in_users(
        parsing.parse_rating_events(messages), ratings, model, output, reg_param
    )


@command(opt.MESSAGES, opt.RATINGS, opt.MODEL, opt.OUTPUT, _REG_PARAM)
def fold_in_products(messages, ratings, model, output, reg_param):
    """Add factors for rated products that are missing from the model."""
    events = parsing.parse_rating_events(messages)
    training.fold_in_new_products(events, ratings, model, output, reg_param)


@command(opt.RATINGS, _CUTOFF, opt.OUTPUT, settings_option(ModelSettings))
def backtest(ratings, cutoff, output, settings):
    """Train on ratings before the cutoff and report the prediction error on the rest."""
    return training.backtest(ratings, cutoff, output, settings)


@command(
    opt.RATINGS,
    opt.MESSAGES,
    _CUTOFF,
    opt.MODEL,
    opt.OUTPUT,
    value("--serving", "the folder of the serving model and its lists"),
    settings_option(ModelSettings),
    settings_option(ListSettings),
)
def promote(*arguments):
    """Retrain, and promote the new model only if it has lower error on the latest messages."""
    return promote_if_better(*arguments)


@command(opt.RATINGS, opt.OUTPUT, settings_option(TuningSettings), opt.RUN_ID)
def tune(ratings, output, settings, run_id):
    """Run a grid search on a single holdout set and report the best hyperparameters."""
    return tuning.tune(ratings, output, settings, run_id)


@command(
    opt.RATINGS,
    opt.OUTPUT,
    settings_option(ModelSettings),
    settings_option(ListSettings),
    opt.RUN_ID,
)
def offline_recs(ratings, output, model_settings, list_settings, run_id):
    """Train the model, then rebuild the user recommendations and similarity lists."""
    result = workflows.offline_recs(
        ratings, output, model_settings, list_settings, run_id=run_id
    )
    return result.lists


@command(
    opt.RATING_FILE,
    opt.OUTPUT,
    settings_option(TuningSettings),
    settings_option(ListSettings),
    opt.RUN_ID,
)
def tuned_refresh(rating_lines, output, tuning_settings, list_settings, run_id):
    """Load the rating file, tune, retrain with the best settings and publish user recommendations."""
    return workflows.tuned_offline_refresh(
        rating_lines, output, tuning_settings, list_settings, run_id
    ).model


@command(opt.MODEL, opt.OUTPUT, settings_option(ListSettings))
def publish_lists(model, output, settings):
    """Rebuild the user recommendations and similarity lists from a stored model."""
    return offline.publish_lists(model, output, settings)


@command(
    opt.SIMILARITY_LISTS,
    opt.PRODUCT_FACTORS,
    opt.OUTPUT,
    value(
        "--min-similarity", "exclusive", type=float, default=ListSettings.min_similarity
    ),
)
def refresh_similarities(old_lists, product_factors, output, min_similarity):
    """Publish a newer model's similarity lists and a diff against the previous ones."""
    return offline.refresh_similarities(
        old_lists, product_factors, output, min_similarity
    )


@command(opt.LIVE_LISTS, opt.RATINGS, opt.PRODUCTS)
def prune_live_recs(lists, ratings, products):
    """Remove already rated and delisted products from the real-time recommendations."""
    serving.prune_live_lists(lists, ratings, products)


@command(
    opt.LIVE_LISTS, opt.RATINGS, opt.SIMILARITY_LISTS, settings_option(ScoringSettings)
)
def backfill_live_recs(lists, ratings, similarity_lists, settings):
    """Backfill missing and empty real-time recommendation lists from stored ratings."""
    serving.backfill_live_lists(lists, ratings, similarity_lists, settings)


@command(
    opt.table("--live-recs", schemas.LIVE_RECS),
    opt.MODEL,
    opt.RATINGS,
    opt.PRODUCTS,
    opt.OUTPUT,
    settings_option(ListSettings),
)
def serve(live_recs, model, ratings, products, output, settings):
    """Rebuild the serving table of recommendations shown in the shop."""
    return serving.publish_served_lists(
        live_recs, model, ratings, products, output, settings
    )


_TABLE_NAME = value(
    "--table", "one of: %(choices)s", choices=sorted(_TABLES), metavar="NAME"
)
_EXTERNAL_TABLE = opt.external_table(opt.combine_options(_TABLES.get, _TABLE_NAME))


@command(opt.SPARK, _EXTERNAL_TABLE, opt.OUTPUT)
def import_table(spark, external, output):
    """Import an external table and publish it for downstream jobs."""
    return overwrite_table(external.read(spark), output, external.table)


@command(
    opt.SPARK, value("--source", "where a job published the table"), _EXTERNAL_TABLE
)
def export_table(spark, source, external):
    """Export a published table to new files, or overwrite a database table with it."""
    external.write(open_table(spark, source, external.table))
