"""Writers. Every writer refuses an existing output folder unless told
otherwise (mode ``errorifexists``), so a finished result is never clobbered."""
