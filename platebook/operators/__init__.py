"""DataFrame-to-DataFrame analyses of order lines, names and trips."""
