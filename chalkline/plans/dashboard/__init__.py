"""Dashboard jobs for browsing predictions, analysing errors and scoring prediction requests."""
