"""Build credit-risk features, train overdue models and score applicants with Spark."""

import inspect
import logging
import pkgutil
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.objective import QUICK_PARAMS, BoostingParams
from creditloom.models.trainers import MODEL_KINDS
from creditloom.operators.ordering import preview
from creditloom.plans import folder_jobs, scoring
from creditloom.plans.features import MODES, FeatureOptions
from creditloom.plans.scoring import PRODUCTION_SETTINGS, ScoringSettings
from creditloom.session import build_session
from creditloom.sources import mixed_folder, split_files
from creditloom.sources.tables import save_table
from creditloom.storage.scratch import SHARED_FOLDER_SETTING
from creditloom.streaming.browsing import BrowseTotals, DailyBrowsing
from creditloom.streaming.job import stream_table
from creditloom.streaming.summaries import (
    FolderIntake,
    WideTable,
    stream_applicant_tables,
    stream_mixed_folder,
)

Command = Callable[[SparkSession, Namespace], None]

PRESETS = {"production": PRODUCTION_SETTINGS.boosting, "quick": QUICK_PARAMS}

_REPORT_LINES = 100


def score(spark: SparkSession, args: Namespace) -> None:
    """Train and score from raw train and test files."""
    options = FeatureOptions(args.mode, args.bank, args.point_in_time)
    scores = scoring.score_split_files(
        spark, args.input, args.output, _build_scoring_settings(args), options
    )
    _report_run(scores, args)


def score_wide(spark: SparkSession, args: Namespace) -> None:
    """Train and score from wide files and a label file."""
    scores = scoring.score_wide_files(
        spark, args.wide, args.labels, args.output, _build_scoring_settings(args)
    )
    _report_run(scores, args)


def score_folder(spark: SparkSession, args: Namespace) -> None:
    """Build the wide file from a mixed folder, then train and score."""
    _report_run(
        folder_jobs.folder_to_scores(
            spark, args.input, args.output, _build_scoring_settings(args)
        ),
        args,
    )


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score raw train and test files with a saved model."""
    scoring.score_with_saved_model(
        spark, args.model, args.input, args.output, args.single_file
    )


def wide(spark: SparkSession, args: Namespace) -> None:
    """Build the wide file from a mixed folder."""
    preview(
        folder_jobs.run_wide_table_pipeline(
            spark, args.input, args.output, args.single_file
        )
    ).show()


def route(spark: SparkSession, args: Namespace) -> None:
    """Save a mixed folder as typed tables and account for every file."""
    account = folder_jobs.folder_to_typed_tables(spark, args.input, args.output)
    account.orderBy("file_name").show(_REPORT_LINES, truncate=False)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the malformed records of a mixed folder."""
    rejected = mixed_folder.validate_folder(spark, args.input, args.output, args.strict)
    rejected.groupBy("reason", "bad_column").count().show(_REPORT_LINES)


def load(spark: SparkSession, args: Namespace) -> None:
    """Save raw train and test files as typed tables."""
    report = split_files.load_split_files(
        spark, args.input, args.output, delivery=args.delivery
    )
    report.show(_REPORT_LINES, truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, such as audits.source_coverage, on a folder of typed tables.

    Its rows are saved as "answer" in the output folder, beside any model or table that it keeps.
    """
    try:
        run = pkgutil.resolve_name(f"creditloom.queries.{args.name}")
    except AttributeError:
        raise SystemExit(
            f"there is no query {args.name!r}; name one as module.function"
        ) from None
    accepted = inspect.signature(run).parameters
    options = {}
    if "output_dir" in accepted:
        options["output_dir"] = args.output
    if "params" in accepted:
        options["params"] = _build_boosting_params(args, accepted["params"].default)
    elif args.preset or _get_boosting_overrides(args):
        raise SystemExit(f"{args.name} takes no boosting settings")
    save_table(run(spark, args.input, **options), f"{args.output}/answer").show()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from the files that land in a folder."""
    if args.table == "summaries":
        job = FolderIntake
        stream = stream_mixed_folder(spark, args.input, args.files_per_batch)
    elif args.table == "wide":
        job = WideTable
        stream = stream_applicant_tables(spark, args.input, args.files_per_batch)
    else:
        job = BrowseTotals if args.table == "totals" else DailyBrowsing
        stream = stream_table(spark, args.input, "browse_history", args.files_per_batch)
    job(spark, args.output).start(stream, args.interval).awaitTermination()


def build_parser() -> ArgumentParser:
    """The command line, with one sub-command per job."""
    parser = ArgumentParser(prog="creditloom", description=__doc__)
    parser.add_argument(
        "--shared-dir", help=f"scratch folder, if {SHARED_FOLDER_SETTING} is unset"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *positionals: str) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for name in positionals:
            sub.add_argument(name)
        sub.set_defaults(command=command)
        return sub

    from_splits = add(score, "input", "output")
    from_splits.add_argument(
        "--mode", choices=MODES, default="nullable", help="rule for gaps"
    )
    from_splits.add_argument(
        "--bank", action="store_true", help="add the bank features"
    )
    from_splits.add_argument(
        "--point-in-time", action="store_true", help="skip post-loan rows"
    )

    from_wide = add(score_wide, "labels", "output")
    from_wide.add_argument("wide", nargs="+")

    trainers = [from_splits, from_wide, add(score_folder, "input", "output")]
    for sub in trainers:
        _add_training_options(sub)
    for sub in [
        *trainers,
        add(predict, "model", "input", "output"),
        add(wide, "input", "output"),
    ]:
        sub.add_argument(
            "--single-file", action="store_true", help="write one result file"
        )

    add(route, "input", "output")
    add(validate, "input", "output").add_argument(
        "--strict", action="store_true", help="fail on a malformed record"
    )
    add(load, "input", "output").add_argument(
        "--delivery",
        type=int,
        required=True,
        help="a new number to stamp the rows with",
    )
    _add_boosting_options(add(query, "name", "input", "output"))

    watcher = add(watch, "input", "output")
    watcher.add_argument(
        "--table", choices=["summaries", "wide", "totals", "daily"], required=True
    )
    watcher.add_argument(
        "--interval", help='such as "1 minute"; else stop when caught up'
    )
    watcher.add_argument("--files-per-batch", type=int, help="largest batch")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    shared = {SHARED_FOLDER_SETTING: args.shared_dir} if args.shared_dir else {}
    args.command(build_session(settings=shared), args)


def _add_training_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        choices=MODEL_KINDS,
        default=PRODUCTION_SETTINGS.model,
        help="model kind",
    )
    parser.add_argument(
        "--holdout",
        type=float,
        default=PRODUCTION_SETTINGS.holdout_fraction,
        help="validation share",
    )
    parser.add_argument(
        "--stable-holdout",
        action="store_true",
        help="keep users on their side as the data grows",
    )
    parser.add_argument(
        "--exact-curve", action="store_true", help="replay trees for exact AUCs"
    )
    parser.add_argument(
        "--curve-stride",
        type=int,
        default=PRODUCTION_SETTINGS.curve_stride,
        help="trees per exact AUC",
    )
    parser.add_argument(
        "--logistic-c",
        type=float,
        default=PRODUCTION_SETTINGS.logistic_c,
        help="inverse L2 strength",
    )
    parser.add_argument(
        "--journal", help="folder for each tree and its AUCs, to resume from"
    )
    _add_boosting_options(parser)


def _add_boosting_options(parser: ArgumentParser) -> None:
    boosting = parser.add_argument_group(
        "boosting", "Single settings override the preset."
    )
    boosting.add_argument(
        "--preset", choices=PRESETS, help="base settings, if not the job's own"
    )
    for setting in fields(BoostingParams):
        boosting.add_argument(f"--{setting.name.replace('_', '-')}", type=setting.type)


def _get_boosting_overrides(args: Namespace) -> dict[str, float]:
    given = {
        setting.name: getattr(args, setting.name) for setting in fields(BoostingParams)
    }
    return {name: value for name, value in given.items() if value is not None}


def _build_boosting_params(args: Namespace, default: BoostingParams) -> BoostingParams:
    return replace(PRESETS.get(args.preset, default), **_get_boosting_overrides(args))


def _build_scoring_settings(args: Namespace) -> ScoringSettings:
    return ScoringSettings(
        model=args.model,
        boosting=_build_boosting_params(args, PRODUCTION_SETTINGS.boosting),
        logistic_c=args.logistic_c,
        holdout_fraction=args.holdout,
        exact_holdout=not args.stable_holdout,
        exact_curve=args.exact_curve,
        curve_stride=args.curve_stride,
        single_file=args.single_file,
        journal_dir=args.journal,
    )


def _report_run(scores: DataFrame, args: Namespace) -> None:
    evaluation = scoring.read_output(scores.sparkSession, args.output, "evaluation")
    evaluation.orderBy(*evaluation.columns[:2]).show(evaluation.count())
    preview(scores.filter("dataset = 'test'")).show()
