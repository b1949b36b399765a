"""Core transformations: selecting a run's rows, enriching them and computing the KPIs."""
