"""Errors raised by data checks."""


class EmptyInputError(RuntimeError):
    """A required input of a run has no rows; the message names the input."""

    def __init__(self, input_name: str, detail: str = ""):
        self.input_name = input_name
        msg = f"empty input: {input_name}"
        super().__init__(f"{msg} ({detail})" if detail else msg)
