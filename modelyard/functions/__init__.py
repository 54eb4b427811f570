"""Column expressions. None of them shuffles or starts a job, so all of them also work on streams."""
