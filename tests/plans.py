"""Reading a DataFrame's physical plan as text."""

import contextlib
import io


def plan_text(df, mode="formatted"):
    """What ``df.explain(mode)`` prints."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
