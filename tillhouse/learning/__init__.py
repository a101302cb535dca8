"""Models trained on the star schema. Predictive models train only on rows dated before their cutoff."""
