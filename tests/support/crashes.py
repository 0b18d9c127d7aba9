"""Fault injection helpers that crash a job between commits."""

from contextlib import contextmanager

from tickertalk.sources.files import Folder

CRASH_MESSAGE = "crash made up for the test"


@contextmanager
def crash_after_commit(monkeypatch):
    """Patch Folder.staged to raise immediately after the next load is committed."""
    original_staged = Folder.staged

    @contextmanager
    def commit_then_crash(folder):
        with original_staged(folder) as staging_dir:
            yield staging_dir
        raise RuntimeError(CRASH_MESSAGE)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "staged", commit_then_crash)
        yield


def run_with_injected_crashes(monkeypatch, run_job):
    """Inject a crash after every commit and restart the job until it has nothing left to commit."""
    for crash_count in range(20):
        try:
            with crash_after_commit(monkeypatch):
                result = run_job()
        except Exception as error:
            if CRASH_MESSAGE not in str(error):
                raise
        else:
            assert crash_count > 0
            return result
    raise AssertionError("the job keeps committing")
