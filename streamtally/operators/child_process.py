"""Executor-side helpers that run an external program once per row."""

from __future__ import annotations

import errno
import os
import select
import signal
import tempfile
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from pathlib import Path
from queue import SimpleQueue
from subprocess import DEVNULL, Popen
from threading import Thread
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, SparkFiles

# Maximum combined length of a call's arguments, in UTF-16 code units.
MAX_ARGUMENT_UNITS = 131_072
# Longer logs from failed calls are truncated to this size: half from the head, half from the tail.
MAX_LOG_BYTES = 1024 * 1024
# Flush buffered results to Spark once they reach this size.
_MAX_BUFFERED_BYTES = 16 * 1024 * 1024
_PREFETCH_FACTOR = 4
_DECODE_BATCH_SIZE = 64
_PIPE_READ_BYTES = 64 * 1024
# Enough to drain a pipe that the child has resized to the system limit of 1 MiB.
_MAX_DRAIN_READS = 17
# Polling interval on systems without process exit notifications (pidfd).
_POLL_SECONDS = 0.002


class CallResult(NamedTuple):
    """Outcome of one call. Successful calls have a result; failed calls have logs."""

    outcome: str
    exit_code: int | None = None
    result: bytes | None = None
    output_log: bytes | None = None
    error_log: bytes | None = None


_CALL_TYPES = (pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary())


def call_for_rows(
    program: Broadcast,
    timeout: float,
    concurrency: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run the program for each row and replace ``_arguments`` with the ``CallResult`` fields."""
    # The program and its result files live in the executor's working directory only for the
    # duration of the task. All retained output is returned to Spark as rows.
    temp_dir = tempfile.TemporaryDirectory(
        prefix="calls-", dir=SparkFiles.getRootDirectory()
    )
    with temp_dir as folder, ThreadPoolExecutor(concurrency) as pool:
        executable = Path(folder, "program")
        executable.write_bytes(program.value)
        executable.chmod(0o700)
        run = partial(call, str(executable), folder=folder, timeout=timeout)
        for batch in batches:
            rows, buffer, buffered_bytes = batch.drop_columns("_arguments"), {}, 0
            if concurrency == 1:
                results = _run_sequentially(run, batch["_arguments"])
            else:
                results = _run_concurrently(
                    pool, run, batch["_arguments"], _PREFETCH_FACTOR * concurrency
                )
            for n_completed, (row_index, result) in enumerate(results, 1):
                buffer[row_index] = result
                buffered_bytes += sum(len(field) for field in result[2:] if field)
                if buffered_bytes >= _MAX_BUFFERED_BYTES or n_completed == len(rows):
                    yield _with_call_results(
                        rows.take(list(buffer)), list(buffer.values())
                    )
                    buffer, buffered_bytes = {}, 0


def _run_sequentially(
    run: Callable[[list[str]], CallResult], arguments: pa.Array
) -> Iterator[tuple[int, CallResult]]:
    """Yield (row index, result) pairs from the current thread, avoiding thread pool overhead."""
    for start in range(0, len(arguments), _DECODE_BATCH_SIZE):
        yield from enumerate(
            map(run, arguments.slice(start, _DECODE_BATCH_SIZE).to_pylist()), start
        )


def _run_concurrently(
    pool: ThreadPoolExecutor,
    run: Callable[[list[str]], CallResult],
    arguments: pa.Array,
    ahead: int,
) -> Iterator[tuple[int, CallResult]]:
    """Yield (row index, result) pairs in completion order, so slow calls do not block others."""
    completed, pending = SimpleQueue(), {}
    for row_index, row_args in enumerate(arguments):
        future = pool.submit(run, row_args.as_py())
        pending[future] = row_index
        future.add_done_callback(completed.put)
        while len(pending) >= (ahead if row_index + 1 < len(arguments) else 1):
            done_future = completed.get()
            yield pending.pop(done_future), done_future.result()


def _with_call_results(
    rows: pa.RecordBatch, results: Sequence[CallResult]
) -> pa.RecordBatch:
    for name, dtype, values in zip(CallResult._fields, _CALL_TYPES, zip(*results)):
        rows = rows.append_column(name, pa.array(values, dtype))
    return rows


def call(
    executable: str, arguments: Sequence[str], folder: str, timeout: float
) -> CallResult:
    """Run ``executable result_file *arguments`` without a shell and classify the outcome."""
    code_units = sum(len(argument.encode("utf-16-le")) // 2 for argument in arguments)
    if code_units > MAX_ARGUMENT_UNITS or any(
        "\0" in argument for argument in arguments
    ):
        return CallResult("bad_argument")
    result_path = os.path.join(folder, os.urandom(16).hex())
    try:
        exit_code, *logs = _run_command(
            [executable, result_path, *map(str.encode, arguments)], timeout
        )
        if exit_code == 0 and os.path.isfile(result_path):
            with open(result_path, "rb", buffering=0) as file:
                return CallResult("ok", 0, file.read())
        outcome = {None: "timeout", 0: "no_result"}.get(exit_code, "nonzero_exit")
        return CallResult(outcome, exit_code, None, *logs)
    except OSError as error:
        if error.errno != errno.E2BIG:
            raise
        return CallResult("bad_argument")
    finally:
        with suppress(FileNotFoundError):
            os.unlink(result_path)


class _LogBuffer:
    """Buffers the head and tail of a pipe's output, which is much cheaper than a log file."""

    def __init__(self, fd: int):
        self._pipe = fd
        self._kept = bytearray()
        self._size = 0
        self._is_open = True

    def read(self) -> bool:
        """Read one chunk from the pipe and return whether it is still open."""
        if chunk := os.read(self._pipe, _PIPE_READ_BYTES):
            self._size += len(chunk)
            self._kept += chunk
            del self._kept[MAX_LOG_BYTES // 2 : -MAX_LOG_BYTES // 2]
        else:
            self._is_open = False
        return self._is_open

    def finish(self) -> bytes:
        """Return the captured log. Later output from background processes is read and discarded."""
        if self._is_open:
            Thread(target=self._discard, daemon=True).start()
        else:
            os.close(self._pipe)
        if truncated_bytes := self._size - len(self._kept):
            midpoint = MAX_LOG_BYTES // 2
            self._kept[midpoint:midpoint] = (
                f"\n[{truncated_bytes} bytes left out]\n".encode()
            )
        return bytes(self._kept)

    def _discard(self) -> None:
        with open(self._pipe, "rb", buffering=0) as pipe:
            while pipe.read(_PIPE_READ_BYTES):
                pass


def _run_command(command: Sequence, timeout: float) -> tuple[int | None, bytes, bytes]:
    """Run a command and return its exit code, stdout and stderr.

    On timeout, the child's process group is killed and the exit code is ``None``. Returns once the
    child exits, even if a background process it started still holds the pipes open.
    """
    process, read_fds = _start(command)
    deadline = time.monotonic() + timeout
    logs = {fd: _LogBuffer(fd) for fd in read_fds}
    exit_fds = _open_exit_fds(process)
    poller = select.poll()

    def poll_logs(wait_seconds: float) -> bool:
        ready_fds = [fd for fd, _ in poller.poll(1000 * wait_seconds) if fd in logs]
        for fd in ready_fds:
            if not logs[fd].read():
                poller.unregister(fd)
        return bool(ready_fds)

    try:
        for fd in (*logs, *exit_fds):
            poller.register(fd, select.POLLIN)
        while process.poll() is None and (remaining := deadline - time.monotonic()) > 0:
            poll_logs(min(remaining, 1 if exit_fds else _POLL_SECONDS))
    finally:
        if timed_out := process.poll() is None:
            with suppress(ProcessLookupError):
                os.killpg(process.pid, signal.SIGKILL)
        exit_code = process.wait()
        for _ in range(_MAX_DRAIN_READS):
            if not poll_logs(0):
                break
        for fd in exit_fds:
            os.close(fd)
        stdout, stderr = map(_LogBuffer.finish, logs.values())
    return (
        None if timed_out and exit_code == -signal.SIGKILL else exit_code,
        stdout,
        stderr,
    )


def _start(command: Sequence) -> tuple[Popen, list[int]]:
    """Start a process in a new session and return it with its stdout and stderr descriptors."""
    pipes = {}
    try:
        pipes.update(os.pipe() for _ in range(2))
        out_fd, err_fd = pipes.values()
        process = Popen(
            command, stdin=DEVNULL, stdout=out_fd, stderr=err_fd, start_new_session=True
        )
        return process, list(pipes)
    except BaseException:
        for read_fd in pipes:
            os.close(read_fd)
        raise
    finally:
        for write_fd in pipes.values():
            os.close(write_fd)


def _open_exit_fds(process: Popen) -> list[int]:
    """Return a list with a pidfd that becomes readable on exit, or an empty list if unavailable."""
    try:
        return [os.pidfd_open(process.pid)]
    except (AttributeError, OSError):
        return []
