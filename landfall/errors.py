"""Exceptions raised for expected load failures."""


class LoadError(Exception):
    """Base class for all load errors."""


class InvalidLaunch(LoadError, ValueError):
    """A launch argument is invalid: `code` is bad_slice, bad_depth, bad_location or bad_target."""

    def __init__(self, code: str, detail: str):
        super().__init__(f"{code}: {detail}")
        self.code = code


class InvalidFeeds(LoadError, ValueError):
    """A feed file failed validation; `faults` lists the errors as (feed number, problem)."""

    def __init__(self, faults: list[tuple[int, str]]):
        super().__init__(
            "; ".join(f"feed {feed_no}: {problem}" for feed_no, problem in faults)
        )
        self.faults = faults


class MissingTable(LoadError):
    """A table required for a write does not exist."""


class ColumnMismatch(LoadError):
    """The input columns do not match the target table's schema."""


class RejectedRows(LoadError):
    """A strict load found messages it cannot process and aborted without writing."""

    def __init__(self, captured_rows: int, rejected_rows: int):
        super().__init__(
            f"{rejected_rows} of {captured_rows} captured rows cannot be processed"
        )
        self.captured_rows = captured_rows
        self.rejected_rows = rejected_rows
