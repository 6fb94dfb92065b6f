"""Runnable jobs: each opens the tables under ``root`` and returns one result DataFrame.

``root`` is a folder with one Parquet table per relation (``ledger.parquet`` and so on). The
functions here only wire tables to operators; the logic lives in ``scanledger.operators``,
``scanledger.plans`` and ``scanledger.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators import analytics, ledger, notes, quality, repair, sessions, stock, suggest, trace, trips, validate
from scanledger.operators import reconcile as rec
from scanledger.plans import components, lateness, mismatches, outcomes, replay, requests
from scanledger.session import new_location
from scanledger.sources import Tables
from scanledger.sources import load
from scanledger.sources.ingest import ingest_commands as ingest_raw
from scanledger.streaming import command_streams as cs
from scanledger.streaming import ledger_streams as ls
from scanledger.streaming import live_views
from scanledger.sources.ledger_store import LedgerStore
from scanledger.sources.write_back import net_changes


def _lines(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return t.note_lines, t.products, t.product_ext, t.ledger


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    return rec.reconcile(*_lines(Tables(spark, root)))


def line_counts(spark: SparkSession, root: str) -> DataFrame:
    return rec.line_counts(*_lines(Tables(spark, root)))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    return rec.orphan_counts(Tables(spark, root).ledger)


def note_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.note_totals(t.note_items, *_lines(t))


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return rec.order_reconciliation(*_lines(Tables(spark, root)))


def note_detail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.note_detail(t.note_items, *_lines(t))


def valid_products(spark: SparkSession, root: str) -> DataFrame:
    return rec.valid_products(Tables(spark, root).note_lines)


def confirm_dispatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.confirm_dispatch(t.commands, *_lines(t))


def confirm_return(spark: SparkSession, root: str) -> DataFrame:
    return rec.confirm_return(Tables(spark, root).commands)


def note_completion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.note_completion(t.note_items, *_lines(t))


def overfilled_lines(spark: SparkSession, root: str) -> DataFrame:
    return rec.overfilled_lines(*_lines(Tables(spark, root)))


def hidden_lines(spark: SparkSession, root: str) -> DataFrame:
    return rec.hidden_lines(*_lines(Tables(spark, root)))


def dispatch_notes(spark: SparkSession, root: str) -> DataFrame:
    return notes.dispatch_notes(Tables(spark, root).note_items)


def return_notes(spark: SparkSession, root: str) -> DataFrame:
    return notes.return_notes(Tables(spark, root).note_items)


def match_notes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return notes.match_notes(t.commands, t.note_items)


def label_state(spark: SparkSession, root: str) -> DataFrame:
    return trace.label_state(Tables(spark, root).ledger)


def _trace_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return t.label_catalog, t.ledger, t.note_lines


def label_history(spark: SparkSession, root: str) -> DataFrame:
    return trace.label_history(*_trace_inputs(Tables(spark, root)))


def last_movement(spark: SparkSession, root: str) -> DataFrame:
    return trace.last_movement(*_trace_inputs(Tables(spark, root)))


def label_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trace.label_status(t.lookups, *_trace_inputs(t))


def status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return trace.status_snapshot(*_trace_inputs(Tables(spark, root)))


def units_in_field(spark: SparkSession, root: str) -> DataFrame:
    return trace.units_in_field(*_trace_inputs(Tables(spark, root)))


def consignment_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trace.consignment_stock(t.ledger, t.note_items)


def return_origins(spark: SparkSession, root: str) -> DataFrame:
    return trace.return_origins(Tables(spark, root).ledger)


def state_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return trace.state_conflicts(*_trace_inputs(Tables(spark, root)))


def label_cycles(spark: SparkSession, root: str) -> DataFrame:
    return trace.label_cycles(Tables(spark, root).ledger)


def customer_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.customer_movements(t.ledger, t.note_items)


def daily_movements(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_movements(Tables(spark, root).ledger)


def note_loading_time(spark: SparkSession, root: str) -> DataFrame:
    return analytics.note_loading_time(Tables(spark, root).ledger)


def return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return analytics.return_rate_by_product(Tables(spark, root).ledger)


def top_dispatched_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_dispatched_products(Tables(spark, root).ledger)


def approx_units_per_customer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.approx_units_per_customer(t.ledger, t.note_items)


def approx_daily_labels(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_labels(Tables(spark, root).ledger)


def approx_loading_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_loading_time_quantiles(Tables(spark, root).ledger)


def migration_backlog(spark: SparkSession, root: str) -> DataFrame:
    return analytics.migration_backlog(Tables(spark, root).ledger)


def repeat_dispatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeat_dispatches(Tables(spark, root).ledger)


def unknown_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.unknown_labels(t.ledger, t.label_master, t.label_catalog)


def label_source_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.label_source_diff(t.label_master, t.label_catalog)


def family_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.family_mismatches(t.ledger, t.label_catalog)


def note_number_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.note_number_mismatches(t.ledger, t.note_items)


def foreign_line_scans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.foreign_line_scans(t.ledger, t.note_lines)


def repeated_note_products(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_note_products(Tables(spark, root).note_lines)


def late_commands(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_commands(Tables(spark, root).commands)


def _scan_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    return t.ledger, t.label_master, t.note_lines, t.products, t.product_ext


def validate_dispatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.validate_scans(t.commands, True, *_scan_inputs(t))


def validate_return(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.validate_scans(t.commands, False, *_scan_inputs(t))


def check_movement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.check_movement(t.commands, t.ledger)


def check_final_control(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.check_final_control(t.commands, t.label_master)


def label_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.label_candidates(validate.scan_commands(t.commands), t.label_master)


def flag_duplicates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.flag_duplicates(validate.scan_commands(t.commands), t.ledger)


def candidates_on_note(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.candidates_on_note(validate.scan_commands(t.commands), t.label_master, t.note_lines)


def allocate_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.allocate_lines(t.commands, *_scan_inputs(t))


def _store(spark: SparkSession, base: DataFrame, update: ledger.LedgerUpdate, path: str) -> DataFrame:
    """Write the changes, then the ledger they lead to, built from the stored changes so that
    what found them runs once; return the stored ledger."""
    update.changes.write.parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    ledger.write_ledger(ledger.merge_ledger_changes(base, changes), f"{path}/ledger")
    return spark.read.parquet(f"{path}/ledger")


def append_scans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _store(spark, t.ledger, ledger.append_scans(t.commands, *_scan_inputs(t)), new_location(spark, "append_scans"))


def delete_latest_scan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _store(spark, t.ledger, ledger.delete_latest_scan(t.commands, t.ledger), new_location(spark, "delete_latest_scan"))


def purge_notes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = new_location(spark, "purge_notes")
    ledger.purge_outcomes(t.commands).write.parquet(f"{path}/outcomes")
    return _store(spark, t.ledger, ledger.purge_notes(t.commands, t.ledger), path)


def undo_scans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    outcomes, update = ledger.undo_scans(t.commands, *_scan_inputs(t))
    _store(spark, t.ledger, update, new_location(spark, "undo_scans"))
    return outcomes


def scan_receipts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger.scan_receipts(t.commands, *_scan_inputs(t))


def command_components(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return components.command_components(t.commands, t.ledger, t.note_lines)


def run_replay(spark: SparkSession, root: str, blocks: int | None = None) -> replay.ReplayResult:
    """Replay the command log of ``root``; its outcomes and changes are stored, its ledger is not."""
    t = Tables(spark, root)
    return replay.replay_commands(spark, t.commands, *_scan_inputs(t), blocks=blocks)


def replay_commands(spark: SparkSession, root: str) -> DataFrame:
    """Replay the command log and store the ledger it leaves; returns the outcomes."""
    result = run_replay(spark, root)
    ledger.write_ledger(result.ledger, f"{new_location(spark, 'replayed')}/ledger")
    return result.outcomes


def explain_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.explain_outcomes(run_replay(spark, root).outcomes, outcomes.message_table(spark))


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.outcome_summary(run_replay(spark, root).outcomes)


def merge_ledger_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replay the log, then merge its changes into a stored ledger by scan_id, twice: the
    second application is recognised and changes nothing."""
    t = Tables(spark, root)
    result = run_replay(spark, root)
    store = LedgerStore(spark, new_location(spark, "ledger_store"))
    store.create(t.ledger)
    store.apply(result.changes, "replay")
    store.apply(result.changes, "replay")
    return store.current()


def ingest_commands(spark: SparkSession, root: str) -> DataFrame:
    """Typed commands from the raw request log; writes them and the quarantine to a new place."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    out = ingest_raw(Tables(spark, root).raw_commands)
    path = new_location(spark, "ingest_commands")
    out.commands.write.parquet(f"{path}/commands")
    out.quarantine.write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/commands")


def load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Copy the relations exported under ``root`` into typed tables; returns rows per table."""
    target = new_location(spark, "load_sources")
    load.write_tables(load.load_from_files(spark, root), target)
    return load.table_summary(spark, target)


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    loc = new_location(spark, name)
    return f"{loc}/out", f"{loc}/checkpoint"


def stream_label_state(spark: SparkSession, root: str) -> DataFrame:
    """Run the label-state stream over the ledger of ``root`` until caught up; return the state."""
    out, ckpt = _stream_folders(spark, "stream_label_state")
    ls.stream_label_state(ls.read_stream(spark, root, "ledger"), out, ckpt).awaitTermination()
    return ls.current_label_state(spark, out)


def stream_note_progress(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out, ckpt = _stream_folders(spark, "stream_note_progress")
    ls.stream_note_progress(ls.read_stream(spark, root, "ledger"), out, ckpt).awaitTermination()
    return ls.current_note_progress(spark, out, t.note_lines, t.products, t.product_ext)


def stream_daily_movements(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_daily_movements")
    ls.stream_daily_movements(ls.read_stream(spark, root, "ledger"), out, ckpt).awaitTermination()
    return ls.current_daily_movements(spark, out)


def stream_ingest_commands(spark: SparkSession, root: str) -> DataFrame:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    out, ckpt = _stream_folders(spark, "stream_ingest_commands")
    cs.stream_ingest_commands(ls.read_stream(spark, root, "raw_commands"), out, ckpt).awaitTermination()
    return cs.current_ingested(spark, out)


def _command_stream(spark: SparkSession, root: str, kind: type[cs.CommandStream] = cs.CommandStream) -> cs.CommandStream:
    t = Tables(spark, root)
    out, ckpt = _stream_folders(spark, "stream_commands")
    stream = kind(spark, out, *_scan_inputs(t))
    stream.start(ls.read_stream(spark, root, "commands"), ckpt).awaitTermination()
    return stream


def stream_commands(spark: SparkSession, root: str) -> DataFrame:
    return _command_stream(spark, root).outcomes()


def stream_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    return _command_stream(spark, root).outcome_counts()


def live_note_progress(spark: SparkSession, root: str) -> DataFrame:
    return _command_stream(spark, root, live_views.NoteProgress).current()


def live_label_state(spark: SparkSession, root: str) -> DataFrame:
    return _command_stream(spark, root, live_views.LabelStates).current()


def answer_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every raw request; the ledger left and the rejected requests are stored beside."""
    t = Tables(spark, root)
    return requests.answer_requests(spark, t.raw_commands, *_scan_inputs(t)).answers


def write_back_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows to insert into and delete from the operational ledger after a replay of the log;
    ``sources.write_back.write_back`` applies them to the database."""
    return net_changes(run_replay(spark, root).changes)


def place_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Lines for the orphan scans; the ledger repaired with them is stored beside."""
    t = Tables(spark, root)
    path = new_location(spark, "place_orphans")
    repair.place_orphans(t.ledger, t.note_lines, t.products, t.product_ext).write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    ledger.write_ledger(repair.repaired_ledger(t.ledger, placed), f"{path}/ledger")
    return placed


def label_round_trips(spark: SparkSession, root: str) -> DataFrame:
    return trace.label_round_trips(Tables(spark, root).ledger)


def customer_return_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.customer_return_rate(t.ledger, t.note_items)


def failed_units_in_field(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.failed_units_in_field(t.label_master, t.ledger, t.note_lines)


def product_shortages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.product_shortages(t.note_items, *_lines(t), t.label_master)


def units_out_by_day(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.units_out_by_day(t.ledger, t.note_items)


def note_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.note_dwell_time(t.ledger, t.commands, run_replay(spark, root).outcomes)


def late_upload_effects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lateness.late_upload_effects(spark, t.commands, *_scan_inputs(t))


def explain_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mismatches.explain_mismatches(run_replay(spark, root), t.ledger, t.note_lines, t.products, t.product_ext)


def suggest_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return suggest.suggest_labels(t.commands, *_scan_inputs(t))


def return_curve(spark: SparkSession, root: str) -> DataFrame:
    return trips.return_curve(Tables(spark, root).ledger)


def return_rate_shifts(spark: SparkSession, root: str) -> DataFrame:
    return trips.return_rate_shifts(Tables(spark, root).ledger)


def loading_peaks(spark: SparkSession, root: str) -> DataFrame:
    return sessions.loading_peaks(Tables(spark, root).ledger)


def stream_loading_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Run the session stream over the ledger of ``root`` until caught up; return the sessions."""
    out, ckpt = _stream_folders(spark, "stream_loading_sessions")
    ls.stream_loading_sessions(ls.read_stream(spark, root, "ledger"), out, ckpt).awaitTermination()
    return ls.current_loading_sessions(spark, out)
