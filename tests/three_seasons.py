"""Twelve synthetic stat lines for five players, with expected results computed without Spark."""

from tests.made_up import HEADER

_LINES = {
    1980: [
        "1,Ada North*,C,22,AAA,80,,36.0,9.0,17.0,.529,0.0,0.0,,9.0,17.0,.529,.529,"
        "4.0,6.0,.667,3.0,9.0,12.0,2.0,0.8,2.5,3.0,3.0,22.0",
        "2,Bo East,PG,24,BBB,75,,30.0,5.0,12.0,.417,0.8,2.4,.333,4.2,9.6,.438,.450,"
        "3.0,3.5,.857,0.5,2.0,2.5,8.0,2.0,0.1,2.6,2.0,13.8",
        HEADER,
        "3,Cy South,SF,23,CCC,60,,20.0,3.0,7.0,.429,0.3,1.0,.300,2.7,6.0,.450,.450,"
        "1.0,1.5,.667,1.0,3.0,4.0,1.5,0.9,0.4,1.2,2.0,7.3",
        "4,Ed Lake,PF,30,AAA,40,,10.0,1.0,3.0,.333,0.0,0.1,.000,1.0,2.9,.345,.333,"
        "0.5,1.0,.500,1.0,1.5,2.5,0.4,0.2,0.3,0.6,1.5,2.5",
    ],
    1981: [
        "1,Ada North*,C,23,AAA,82,,38.0,10.0,18.0,.556,0.0,0.0,,10.0,18.0,.556,.556,"
        "5.0,7.0,.714,3.5,9.5,13.0,2.5,1.0,3.0,3.2,3.0,25.0",
        "2,Cy South,SF-PF,24,TOT,70,,28.0,5.0,11.0,.455,0.6,1.8,.333,4.4,9.2,.478,.482,"
        "2.0,2.5,.800,1.5,4.0,5.5,2.2,1.2,0.5,1.8,2.5,12.6",
        "3,Di West,SG,22,BBB,12,,5.0,0.5,1.5,.333,0.2,0.8,.250,0.3,0.7,.429,.400,"
        "0.0,0.0,,0.1,0.4,0.5,0.6,0.3,0.0,0.4,0.5,1.2",
        "4,Ed Lake,PF,31,AAA,30,,8.0,0.8,2.0,.400,0.0,0.0,,0.8,2.0,.400,.400,"
        "0.3,0.5,.600,0.7,1.3,2.0,0.3,0.1,0.2,0.5,1.2,1.9",
    ],
    1982: [
        "1,Ada North*,C,24,AAA,78,78,37.0,9.5,18.0,.528,0.0,0.1,.000,9.5,17.9,.531,.528,"
        "5.5,7.0,.786,3.0,9.0,12.0,3.0,0.9,2.7,2.8,3.0,24.5",
        "2,Bo East,PG,26,CCC,65,40,26.0,4.0,10.0,.400,1.0,2.8,.357,3.0,7.2,.417,.450,"
        "2.0,2.4,.833,0.4,1.8,2.2,6.5,1.6,0.1,2.2,2.0,11.0",
        "3,Cy South,SF,25,BBB,81,81,34.0,7.0,14.0,.500,0.9,2.5,.360,6.1,11.5,.530,.532,"
        "3.0,4.0,.750,1.8,4.7,6.5,3.1,1.4,0.6,2.1,2.6,17.9",
        "4,Di West,SG,23,BBB,55,5,16.0,2.5,6.0,.417,0.7,2.0,.350,1.8,4.0,.450,.475,"
        "1.0,1.2,.833,0.4,1.4,1.8,1.7,0.7,0.1,1.0,1.4,6.7",
    ],
}

EXPORTS = {f"season_{year}.csv": ["", HEADER, *lines] for year, lines in _LINES.items()}

# (name, year): experience, zTOT, nTOT
EXPECTED_TOTALS = {
    ("Ada North", 1980): (0, 3.666919, 1.927769),
    ("Ada North", 1981): (1, 7.287951, 5.136364),
    ("Ada North", 1982): (2, 1.775403, 1.138588),
    ("Bo East", 1980): (0, 3.128098, 2.459517),
    ("Bo East", 1982): (2, 0.644102, 0.941483),
    ("Cy South", 1980): (0, -1.025834, -1.071094),
    ("Cy South", 1981): (1, 3.766377, 2.549489),
    ("Cy South", 1982): (2, 1.487938, 0.325572),
    ("Di West", 1981): (0, -3.031373, -3.462206),
    ("Di West", 1982): (1, -3.227942, -2.405642),
    ("Ed Lake", 1980): (0, -3.994182, -3.316193),
    ("Ed Lake", 1981): (1, -3.867455, -4.223646),
}

# Ada North in 1980, by column header: z-score, normalized score
EXPECTED_CATEGORY_SCORES = {
    "FG": (1.487503, 1.0),
    "FT": (-0.387733, -0.263660),
    "3P": (-0.728493, -0.523810),
    "TRB": (1.481818, 1.0),
    "AST": (-0.285420, -0.194030),
    "STL": (-0.233333, -0.170732),
    "BLK": (1.490730, 1.0),
    "TOV": (-1.012519, -0.92),
    "PTS": (1.254636, 1.0),
}
