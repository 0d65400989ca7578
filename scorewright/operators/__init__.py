"""DataFrame-to-DataFrame operators of the bureau pipeline."""
