"""DataFrame-to-DataFrame operators; they read nothing and write nothing."""
