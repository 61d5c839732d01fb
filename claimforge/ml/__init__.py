"""Payment models: training, evaluation, experiment tracking and monitoring."""
