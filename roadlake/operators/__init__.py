"""DataFrame-to-DataFrame operators: dataset builders, profiles, measures and analyses."""
