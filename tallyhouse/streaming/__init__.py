"""Restartable streaming jobs that keep warehouse tables up to date."""
