"""A small passenger fixture. All names, tickets and values are made up for the tests."""

TRAIN = [
    # PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin
    (1, 0, 1, "Alder, Mr. Tom", "male", 40.0, 1, 0, "QX 100", 120.0, "C10"),
    (2, 1, 1, "Alder, Mrs. Tom (Ann Lee)", "female", 36.0, 1, 0, "QX 100", 120.0, "C10"),
    (3, 1, 2, "O'Birch, Dr. Sam", "male", 50.0, 1, 0, "2001", 52.0, ""),
    (4, 1, 2, "O'Birch, Mme. Eve", "female", 44.5, 1, 0, "2001", 52.0, ""),
    (5, 0, 3, "Cedar, Mr. Ian", "male", None, 1, 0, "B/7 300", 16.0, ""),
    (6, 0, 3, "Cedar, Mrs. Ida", "female", 30.0, 1, 0, "B/7 300", 16.0, ""),
    (7, 1, 3, "Dunn, Mrs. Uma", "female", 34.0, 0, 3, "40001", 28.0, "G6"),
    (8, 1, 3, "Dunn, Master. Leo", "male", 0.75, 2, 1, "40001", 28.0, "G6"),
    (9, 1, 3, 'Dunn, Miss. Zoe "Zo"', "female", 14.5, 2, 1, "40001", 28.0, "G6"),
    (10, 0, 3, "Elm, Mr. Ray", "male", 15.0, 1, 0, "K.R. 55", 18.0, ""),
    (11, 1, 3, "Elm, Miss. Joy", "female", 4.0, 1, 0, "K.R. 55", 18.0, ""),
    (12, 0, 1, "van Fir, Col. Max", "male", 60.0, 0, 0, "FREE", 0.0, "T"),
    (13, 0, 3, "Gum-Hart, Mr. Ned", "male", 28.5, 0, 0, "RV/T2. 9", 13.0, "F G12"),
    (14, 0, 3, "Ivy, Pat", "male", 21.0, 0, 0, "RV/T2. 9", 13.0, ""),
    (15, 1, 2, "Juniper, Mr. Abe", "male", 32.0, 1, 0, "2002", 25.0, ""),
    (16, 0, 2, "Juniper, Mrs. Bea", "female", 29.0, 1, 0, "2002", 25.0, ""),
]
TEST = [
    (17, 3, "Dunn, Master. Kit", "male", None, 2, 1, "40001", 28.0, "G6"),
    (18, 3, "Kale, Miss. Una", "female", None, 0, 0, "512345", 7.75, ""),
    (19, 3, "Larch, Mr. Odo", "male", 61.0, 0, 0, "3700", None, ""),
    (20, 2, "Maple, Master. Gus", "male", None, 0, 0, "LM/NORD 7", 15.0, ""),
    (21, 1, "Nettle, Mr. Hal", "male", 45.0, 1, 0, "110", 90.0, "B5 B7"),
    (22, 1, "Nettle, Mrs. Fay", "female", None, 1, 0, "110", 90.0, "B5 B7"),
]
TRAIN_SCHEMA = (
    "PassengerId BIGINT, Survived INT, Pclass INT, Name STRING, Sex STRING, Age DOUBLE, SibSp INT, "
    "Parch INT, Ticket STRING, Fare DOUBLE, Cabin STRING"
)
TEST_SCHEMA = (
    "PassengerId BIGINT, Pclass INT, Name STRING, Sex STRING, Age DOUBLE, SibSp INT, Parch INT, "
    "Ticket STRING, Fare DOUBLE, Cabin STRING"
)


def fixture_tables(spark, *, embarked="S"):
    from pyspark.sql import functions as F

    train = spark.createDataFrame(TRAIN, TRAIN_SCHEMA).withColumn("Embarked", F.lit(embarked))
    test = spark.createDataFrame(TEST, TEST_SCHEMA).withColumn("Embarked", F.lit(embarked))
    return train, test
