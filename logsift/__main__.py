"""Command line: run one job over a folder of tables, or a streaming application on Kafka.

    python -m logsift run TABLES_DIR JOB [--out FOLDER]
    python -m logsift reducer BROKERS STDOUT_TOPIC STDERR_TOPIC REDUCED_TOPIC CHECKPOINT_DIR
    python -m logsift reduced-topic BROKERS STDOUT_TOPIC STDERR_TOPIC REDUCED_TOPIC CHECKPOINT_DIR
    python -m logsift relay BROKERS STDERR_TOPIC REDUCED_TOPIC CHECKPOINT_DIR
    python -m logsift splitter BROKERS RAW_TOPIC STDERR_TOPIC STDOUT_TOPIC QUARANTINE_TOPIC CHECKPOINT_DIR
    python -m logsift load-files BROKERS LOG_FOLDER RAW_TOPIC CHECKPOINT_DIR
    python -m logsift statistics BROKERS RAW_TOPIC CHECKPOINT_DIR
    python -m logsift reduce-raw BROKERS RAW_TOPIC REDUCED_TOPIC CHECKPOINT_DIR

Settings of an application follow as ``--name value``, such as ``--starting-offsets latest``
(default: earliest), ``--max-offsets-per-trigger 100000`` or ``--salt-buckets 64``.
"""

import sys

from logsift.plans import file_queries, generator_queries, incident_queries, stream_queries, topic_queries
from logsift.session import build_session
from logsift.streaming import apps

JOB_MODULES = (stream_queries, topic_queries, file_queries, generator_queries, incident_queries)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def split_settings(args: list[str]) -> tuple[list[str], dict[str, str | int]]:
    """Plain arguments, and ``--some-name value`` pairs as keywords, whole numbers as such."""
    first = next((i for i, arg in enumerate(args) if arg.startswith("--")), len(args))
    names, values = args[first::2], args[first + 1 :: 2]
    if len(names) != len(values) or not all(name.startswith("--") for name in names):
        raise SystemExit(f"settings must be given as --name value: {' '.join(args[first:])}")
    return args[:first], {name[2:].replace("-", "_"): int(value) if value.isdecimal() else value for name, value in zip(names, values)}


def main(argv: list[str]) -> None:
    if len(argv) < 2:
        raise SystemExit(__doc__)
    command, args = argv[1], argv[2:]
    spark = build_session()
    if command == "run":
        tables_dir, name = args[0], args[1]
        result = _job(name)(spark, tables_dir)
        if "--out" in args:
            result.write.mode("errorifexists").parquet(args[args.index("--out") + 1])
        else:
            result.show(20, truncate=False)
        return
    streaming = {
        "reducer": apps.run_reducer,
        "relay": apps.run_relay,
        "reduced-topic": apps.run_reduced_topic,
        "splitter": apps.run_splitter,
        "load-files": apps.run_file_loader,
        "statistics": apps.run_statistics,
        "reduce-raw": apps.run_reduce_raw,
    }
    if command not in streaming:
        raise SystemExit(__doc__)
    plain, settings = split_settings(args)
    streaming[command](spark, *plain, **settings).awaitTermination()


if __name__ == "__main__":
    main(sys.argv)
