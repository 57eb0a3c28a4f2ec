"""Models trained on the activity log. Predictive models train on data before a cutoff and are evaluated on the rest."""
