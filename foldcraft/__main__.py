"""Runs a job from the command line: ``python -m foldcraft <job> --help``.

The options of a job are the parameters of its function. Mappings are given as JSON.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from foldcraft.plans.choosing import choose_and_submit, rank_regressors
from foldcraft.plans.exploration import explore_categories, profile_tables
from foldcraft.plans.features import select_features
from foldcraft.plans.folding import create_folds
from foldcraft.plans.ingest import ingest_uploads
from foldcraft.plans.scoring import score_ensemble, score_with_schema
from foldcraft.plans.search import search_model
from foldcraft.plans.training import train_folds, train_model, validate_folds

JOBS = (
    ingest_uploads,
    profile_tables,
    explore_categories,
    create_folds,
    select_features,
    train_model,
    train_folds,
    validate_folds,
    score_ensemble,
    search_model,
    score_with_schema,
    choose_and_submit,
    rank_regressors,
)


def _argparse_type_kwargs(type_hint) -> dict:
    if isinstance(type_hint, UnionType):
        return _argparse_type_kwargs(typing.get_args(type_hint)[0])
    if typing.get_origin(type_hint) is Sequence:
        return {"nargs": "+"}
    if typing.get_origin(type_hint) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return (
        {"action": argparse.BooleanOptionalAction}
        if type_hint is bool
        else {"type": type_hint}
    )


def _add_job_parser(subparsers, job: Callable) -> None:
    doc = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
    )
    parser.set_defaults(job=job)
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        arg_kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else default_kwargs
        )
        parser.add_argument(
            "--" + name.replace("_", "-"),
            **arg_kwargs,
            **_argparse_type_kwargs(type_hints[name]),
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and show the first rows if it returns a DataFrame."""
    parser = argparse.ArgumentParser(prog="foldcraft", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        _add_job_parser(subparsers, job)
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("foldcraft").setLevel(logging.INFO)
    result = options.pop("job")(
        SparkSession.builder.appName("foldcraft").getOrCreate(), **options
    )
    if isinstance(result, DataFrame):
        result.show()


if __name__ == "__main__":
    main()
