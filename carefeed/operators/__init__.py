"""Generic DataFrame operators.  They take column names as arguments and know
nothing of the social-care tables, so each can be tested on small frames."""
